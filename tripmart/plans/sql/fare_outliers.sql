-- needs: clean_trips
SELECT trip_id, meter_on_zone_id, meter_off_zone_id, fare_amount,
       quantile_disc(fare_amount, 0.25) OVER route AS q1,
       quantile_disc(fare_amount, 0.75) OVER route AS q3,
       count(*) OVER route AS route_trips
FROM clean_trips
WHERE fare_amount > 0 AND meter_on_zone_id IS NOT NULL AND meter_off_zone_id IS NOT NULL
WINDOW route AS (PARTITION BY meter_on_zone_id, meter_off_zone_id)
QUALIFY route_trips >= 10 AND (fare_amount < q1 - 3 * (q3 - q1) OR fare_amount > q3 + 3 * (q3 - q1))
