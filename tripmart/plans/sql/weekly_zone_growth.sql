-- needs: trip_fact
WITH weeks AS (
    SELECT date_trunc('week', meter_on)::DATE AS monday, pickup_borough, pickup_zone,
           sum(total_amount) AS amount
    FROM trip_fact
    GROUP BY ALL
)
SELECT yearweek(monday) AS year_week, pickup_borough, pickup_zone,
       amount AS total_amount, previous_amount,
       if(previous_amount > 0, (amount - previous_amount) / previous_amount, NULL) AS growth,
       if(amount IS NULL, NULL,
          rank() OVER (PARTITION BY monday, pickup_borough ORDER BY amount DESC)) AS borough_rank
FROM weeks
LEFT JOIN (SELECT monday + 7 AS monday, pickup_borough, pickup_zone, amount AS previous_amount
           FROM weeks) USING (monday, pickup_borough, pickup_zone)
