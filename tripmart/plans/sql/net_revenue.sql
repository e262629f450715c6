-- needs: trip_fact
SELECT date_trunc('month', meter_on)::TIMESTAMP AS report_year_month, pickup_borough,
       count(*) FILTER (class = 'returned') AS returned_trips,
       count(*) FILTER (class = 'suspicious') AS suspicious_trips,
       count(*) FILTER (class = 'net') AS net_trips,
       sum(amount) AS gross_amount,
       sum(if(class = 'returned', amount, 0)) AS returned_amount,
       sum(if(class = 'suspicious', amount, 0)) AS suspicious_amount,
       sum(if(class = 'net', amount, 0)) AS net_amount
FROM (SELECT *, coalesce(total_amount, 0) AS amount,
             if(is_returned, 'returned', if(is_suspicious, 'suspicious', 'net')) AS class
      FROM trip_fact)
GROUP BY ALL
