-- needs: valid_records
WITH arrivals AS (
    SELECT trip_id, meter_on, DATE '-infinity' AS arrived FROM valid_records
    UNION ALL
    SELECT trip_id, meter_on, file_month FROM {valid_records with raw_trips = inbox_trips}
),
marks AS (
    SELECT file_month,
           max(least(meter_on, file_month)) FILTER (meter_on IS NOT NULL) AS mark,
           coalesce(mark - to_days(35), '-infinity') AS cutoff
    FROM (SELECT DISTINCT file_month FROM inbox_trips)
    LEFT JOIN arrivals ON arrived < file_month
    GROUP BY file_month
),
loaded AS (
    SELECT file_month AS load, trip_id
    FROM marks JOIN arrivals ON arrived <= file_month AND meter_on::DATE >= cutoff
    UNION ALL
    SELECT DATE '-infinity', trip_id FROM valid_records
),
first_loads AS (SELECT trip_id, min(load) AS load FROM loaded GROUP BY trip_id)
SELECT file_month, mark,
       (SELECT count(*) FROM inbox_trips r WHERE r.file_month = m.file_month) AS delivered_rows,
       (SELECT count(*) FROM inbox_trips r
        WHERE r.file_month = m.file_month AND tpep_pickup_datetime::DATE < cutoff) AS skipped_rows,
       (SELECT count(DISTINCT trip_id) FROM loaded WHERE load = m.file_month) AS upserted_rows,
       (SELECT count(*) FROM first_loads WHERE load = m.file_month) AS inserted_rows,
       (SELECT count(*) FROM first_loads WHERE load <= m.file_month) AS stored_rows
FROM marks m
