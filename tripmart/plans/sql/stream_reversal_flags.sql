-- needs: flag_trips
SELECT trip_id, vendor_id, COLUMNS('^meter_'), fare_amount, total_amount
FROM flag_trips
WHERE is_returned
