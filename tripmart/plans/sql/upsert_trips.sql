-- needs: clean_trips
WITH batch AS (FROM {clean_trips with raw_trips = inbox_trips})
SELECT *, 'kept' AS outcome FROM clean_trips ANTI JOIN batch USING (trip_id)
UNION ALL SELECT *, 'replaced' FROM batch SEMI JOIN clean_trips USING (trip_id)
UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN clean_trips USING (trip_id)
