-- needs: trip_fact
SELECT grouping(report_year_month, pickup_borough, vendor_id, payment_type) AS rolled_up,
       report_year_month, pickup_borough, vendor_id, payment_type, count(*) AS total_trips,
       sum(total_amount) AS total_amount, sum(tip_amount) AS total_tip_amount
FROM (SELECT *, date_trunc('month', meter_on)::TIMESTAMP AS report_year_month FROM trip_fact)
GROUP BY CUBE (report_year_month, pickup_borough, vendor_id, payment_type)
HAVING count(*) > 0
