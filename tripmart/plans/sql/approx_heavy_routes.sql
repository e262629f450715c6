SELECT pulocationid, dolocationid, count(*) AS estimated_rows
FROM raw_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
