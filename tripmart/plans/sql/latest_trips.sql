FROM raw_trips ORDER BY tpep_pickup_datetime DESC NULLS LAST, COLUMNS(*) LIMIT 5
