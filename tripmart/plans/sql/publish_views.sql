-- needs: daily_totals_by_zone, weekly_totals_by_zone, totals_by_hour, totals_by_weekday
-- needs: discrepancy_report, quality_flag_report
SELECT month AS report_year_month,
       fact_trips,
       (SELECT sum(total_trips)::BIGINT FROM daily_totals_by_zone r
        WHERE r.report_year_month = month) AS daily_trips,
       (SELECT sum(total_trips)::BIGINT FROM discrepancy_report r
        WHERE r.report_year_month = month) AS discrepancy_trips,
       (SELECT sum(total_trips)::BIGINT FROM quality_flag_report r
        WHERE r.report_year_month = month) AS quality_trips,
       fact_amount,
       (SELECT sum(total_amount) FROM daily_totals_by_zone r
        WHERE r.report_year_month = month) AS daily_amount,
       (SELECT sum(total_amount) FROM totals_by_hour r
        WHERE r.report_year_month = month) AS hourly_amount,
       (SELECT sum(total_amount) FROM totals_by_weekday r
        WHERE r.report_year_month = month) AS weekday_amount
FROM (
    SELECT date_trunc('month', meter_on)::TIMESTAMP AS month,
           count(*) AS fact_trips, sum(total_amount) AS fact_amount
    FROM trip_fact
    GROUP BY ALL
)
