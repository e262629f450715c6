-- needs: clean_trips, valid_records
-- The cleaned trips, each with the first delivery that holds a valid copy of it.
FROM clean_trips
JOIN (SELECT trip_id, min(file_month) AS file_month FROM valid_records GROUP BY trip_id) USING (trip_id)
