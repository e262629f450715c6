-- needs: clean_trips
WITH lookbacks AS (
    SELECT lookback_days, mark,
           (mark - to_days(lookback_days::INT) - to_microseconds(1))::DATE + 1 AS first_date
    FROM (SELECT unnest([7, 14, 35, 60, 90]::BIGINT[]) AS lookback_days, max(meter_on) AS mark
          FROM clean_trips)
)
SELECT *,
       (SELECT count(*) FROM raw_trips
        WHERE tpep_pickup_datetime >= coalesce(first_date, '-infinity')) AS reprocessed_rows,
       (SELECT count(*) FROM inbox_trips
        WHERE tpep_pickup_datetime >= coalesce(first_date, '-infinity')) AS caught_rows,
       (SELECT count(*) FROM inbox_trips WHERE tpep_pickup_datetime < first_date) AS missed_rows
FROM lookbacks
