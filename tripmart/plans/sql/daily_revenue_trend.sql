-- needs: trip_fact
WITH days AS (
    SELECT pickup_borough, meter_on::DATE AS date, sum(coalesce(total_amount, 0)) AS total_amount
    FROM trip_fact
    GROUP BY ALL
)
SELECT day.*,
       sum(earlier.total_amount) FILTER (day.date - earlier.date < 7)::DOUBLE / 7 AS avg_7_day_amount,
       sum(earlier.total_amount) FILTER (earlier.date >= date_trunc('month', day.date))
           AS month_to_date_amount
FROM days AS day
JOIN days AS earlier ON earlier.pickup_borough = day.pickup_borough AND earlier.date <= day.date
GROUP BY ALL
