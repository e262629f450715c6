-- needs: trip_fact
SELECT meter_on::DATE AS date, pickup_borough,
       count(*) AS total_trips, sum(total_amount) AS total_amount
FROM trip_fact
GROUP BY ALL
