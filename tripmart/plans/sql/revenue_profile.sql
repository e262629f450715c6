-- needs: clean_trips
SELECT dimension, slot, sum(total_amount) AS total_amount, sum(tip_amount) AS total_tip_amount,
       row_number() OVER (PARTITION BY dimension ORDER BY sum(total_amount) DESC NULLS LAST, slot)
           AS revenue_rank
FROM (SELECT *, unnest(['hour', 'weekday']) AS dimension,
             unnest([hour(meter_on), isodow(meter_on)]) AS slot
      FROM clean_trips)
GROUP BY dimension, slot
