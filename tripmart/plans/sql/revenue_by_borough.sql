-- needs: trip_fact
SELECT period_type, period_start, pickup_borough, count(*) AS total_trips,
       sum(total_amount) AS total_amount, sum(tip_amount) AS total_tip_amount
FROM (SELECT *, unnest(['day', 'week', 'all']) AS period_type,
             unnest([meter_on::DATE, date_trunc('week', meter_on)::DATE, NULL]) AS period_start
      FROM trip_fact)
GROUP BY ALL
