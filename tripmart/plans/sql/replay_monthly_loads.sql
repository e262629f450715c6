-- needs: delivery_marks
WITH loaded AS (
    SELECT m.file_month AS load, trip_id
    FROM delivery_marks m
    JOIN valid_records v ON v.file_month <= m.file_month AND meter_on::DATE >= cutoff
),
first_loads AS (SELECT trip_id, min(load) AS load FROM loaded GROUP BY trip_id)
SELECT file_month, mark,
       (SELECT count(*) FROM raw_trips r WHERE r.file_month = m.file_month) AS delivered_rows,
       (SELECT count(*) FROM raw_trips r
        WHERE r.file_month = m.file_month AND tpep_pickup_datetime::DATE < cutoff) AS skipped_rows,
       (SELECT count(DISTINCT trip_id) FROM loaded WHERE load = m.file_month) AS upserted_rows,
       (SELECT count(*) FROM first_loads WHERE load = m.file_month) AS inserted_rows,
       (SELECT count(*) FROM first_loads WHERE load <= m.file_month) AS stored_rows
FROM delivery_marks m
