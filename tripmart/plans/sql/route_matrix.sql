-- needs: trip_fact
SELECT meter_on_zone_id, meter_off_zone_id, pickup_zone, dropoff_zone,
       count(*) AS total_trips, sum(total_amount) AS total_amount,
       list_sort(list(trip_distance))[(count(*) * 50 + 99) // 100] AS median_distance,
       list_sort(list(duration_seconds))[(count(*) * 50 + 99) // 100] AS median_seconds,
       list_sort(list(duration_seconds))[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM trip_fact
GROUP BY ALL
