-- needs: arrived_trips
WITH growth AS (
    SELECT date_trunc('month', meter_on)::TIMESTAMP AS report_year_month, file_month,
           count(*) AS new_trips, sum(coalesce(total_amount, 0)) AS new_amount
    FROM arrived_trips
    GROUP BY ALL
)
SELECT report_year_month, file_month,
       date_diff('month', report_year_month, file_month) AS lag_months, new_trips, new_amount,
       (sum(new_trips) OVER so_far)::BIGINT AS known_trips,
       sum(new_amount) OVER so_far AS known_amount,
       known_trips / sum(new_trips) OVER (PARTITION BY report_year_month) AS completeness
FROM growth
WINDOW so_far AS (PARTITION BY report_year_month ORDER BY file_month)
