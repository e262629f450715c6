SELECT vendorid AS vendor_id,
       lag(tpep_pickup_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_pickup_datetime)
           AS gap_start,
       tpep_pickup_datetime AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT vendorid, tpep_pickup_datetime FROM raw_trips WHERE vendorid IS NOT NULL)
QUALIFY gap_seconds > 7200
