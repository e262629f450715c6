-- needs: staged_records
SELECT trip_id, count(*) AS n, count(DISTINCT file_month) AS deliveries,
       min(trip_distance) AS min_distance, max(trip_distance) AS max_distance
FROM staged_records
GROUP BY trip_id
HAVING n > 1
