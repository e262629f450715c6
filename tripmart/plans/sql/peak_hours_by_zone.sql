-- needs: clean_trips
SELECT meter_on_zone_id,
       row_number() OVER (PARTITION BY meter_on_zone_id ORDER BY total_amount DESC, day_of_week, hour)
           AS slot_rank,
       day_of_week, hour, total_trips, total_amount
FROM (SELECT meter_on_zone_id, isodow(meter_on) AS day_of_week, hour(meter_on) AS hour,
             count(*) AS total_trips, sum(coalesce(total_amount, 0)) AS total_amount
      FROM clean_trips
      WHERE meter_on_zone_id IS NOT NULL
      GROUP BY ALL)
QUALIFY slot_rank <= 3
