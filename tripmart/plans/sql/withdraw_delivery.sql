-- needs: trip_fact
WITH remaining_rows AS (FROM raw_trips WHERE file_month <> DATE '2025-01-01')
SELECT trip_id, if(rebuilt.meter_on IS NULL, 'removed', 'changed') AS change, earlier.meter_on,
       earlier.trip_distance AS old_trip_distance, earlier.fare_amount AS old_fare_amount,
       earlier.total_amount AS old_total_amount, earlier.is_returned AS old_is_returned,
       rebuilt.trip_distance, rebuilt.fare_amount, rebuilt.total_amount, rebuilt.is_returned
FROM (FROM trip_fact EXCEPT FROM {trip_fact with raw_trips = remaining_rows}) AS earlier
LEFT JOIN {trip_fact with raw_trips = remaining_rows} AS rebuilt USING (trip_id)
