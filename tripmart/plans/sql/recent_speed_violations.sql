-- needs: recent_records
SELECT trip_id, vendor_id, meter_on, trip_distance, seconds, round(speed * 100) / 100 AS average_speed
FROM recent_records
WHERE average_speed NOT BETWEEN 0 AND 100
