-- needs: judged_archive
FROM raw_trips
UNION ALL BY NAME
SELECT * EXCLUDE (fits)
         REPLACE (passenger_count::BIGINT AS passenger_count, ratecodeid::BIGINT AS ratecodeid)
FROM judged_archive
WHERE fits
