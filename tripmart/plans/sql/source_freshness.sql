SELECT as_of, latest_pickup,
       (epoch_us(as_of) - epoch_us(latest_pickup)) / 86400e6 AS age_days,
       CASE WHEN age_days IS NULL OR age_days > 80 THEN 'error'
            WHEN age_days > 40 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT unnest([make_timestamp(2025, month, 1, 8, 0, 0) FOR month IN [5, 6, 7]]) AS as_of,
             max(tpep_pickup_datetime) AS latest_pickup
      FROM raw_trips)
