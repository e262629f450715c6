-- needs: all_delivered_rows, refresh_fact
SELECT trip_id, if(earlier.meter_on IS NULL, 'added', 'changed') AS change,
       rebuilt.meter_on, rebuilt.trip_distance, rebuilt.total_amount, rebuilt.is_returned,
       earlier.trip_distance AS old_trip_distance, earlier.is_returned AS old_is_returned
FROM (FROM {trip_fact with raw_trips = all_delivered_rows} EXCEPT FROM refresh_fact) AS rebuilt
LEFT JOIN refresh_fact AS earlier USING (trip_id)
