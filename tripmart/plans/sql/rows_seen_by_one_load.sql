-- needs: clean_trips
-- The history, and the inbox rows inside the lookback. A load must equal a rebuild over these.
FROM raw_trips
UNION ALL BY NAME
FROM inbox_trips
WHERE tpep_pickup_datetime::DATE
    >= (SELECT coalesce(max(meter_on) - to_days(35), '-infinity') FROM clean_trips)
