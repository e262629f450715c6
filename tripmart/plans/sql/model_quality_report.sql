-- needs: daily_totals_by_zone, weekly_totals_by_zone, totals_by_hour, totals_by_weekday
-- needs: discrepancy_report, quality_flag_report
WITH counts AS (
    SELECT 'stage_trips' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(trip_id)$'))
               AS "\0:not_null"
    FROM stage_trips
    UNION ALL BY NAME
    SELECT 'enrich_zones' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(zone_status)$'))
               AS "\0:not_null",
           count(*) FILTER (
               zone_status NOT IN ('Zone unknown', 'Zone outside NYC', 'Zone inside NYC'))
               AS "zone_status:accepted_values"
    FROM enrich_zones
    UNION ALL BY NAME
    SELECT 'trip_fact' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(trip_id|pickup_.*|dropoff_.*)$'))
               AS "\0:not_null",
           count(*) FILTER (payment_type = 0 AND rate_code_id <> 99)
               AS "rate_code_id:accepted_values",
           (SELECT count(*) FROM (SELECT 1 FROM trip_fact
            GROUP BY trip_id HAVING count(trip_id) > 1))
               AS "trip_id:unique"
    FROM trip_fact
    UNION ALL BY NAME
    SELECT 'daily_totals_by_zone' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(date|pickup_borough|pickup_zone)$'))
               AS "\0:not_null",
           (SELECT count(*) FROM (SELECT 1 FROM daily_totals_by_zone
            GROUP BY date, pickup_borough, pickup_zone HAVING count(*) > 1))
               AS "*:unique_combination"
    FROM daily_totals_by_zone
    UNION ALL BY NAME
    SELECT 'weekly_totals_by_zone' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(year_week|pickup_borough|pickup_zone)$'))
               AS "\0:not_null",
           (SELECT count(*) FROM (SELECT 1 FROM weekly_totals_by_zone
            GROUP BY year_week, pickup_borough, pickup_zone HAVING count(*) > 1))
               AS "*:unique_combination"
    FROM weekly_totals_by_zone
    UNION ALL BY NAME
    SELECT 'totals_by_hour' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(report_year_month|hour)$'))
               AS "\0:not_null",
           count(*) FILTER (hour NOT BETWEEN 0 AND 23) AS "hour:accepted_range"
    FROM totals_by_hour
    UNION ALL BY NAME
    SELECT 'totals_by_weekday' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(report_year_month|day_of_week)$'))
               AS "\0:not_null",
           count(*) FILTER (day_of_week NOT BETWEEN 1 AND 7) AS "day_of_week:accepted_range"
    FROM totals_by_weekday
    UNION ALL BY NAME
    SELECT 'discrepancy_report' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(report_year_month|vendor_id|rate_code_id|payment_type)$'))
               AS "\0:not_null",
           (SELECT count(*) FROM (SELECT 1 FROM discrepancy_report
            GROUP BY report_year_month, vendor_id, rate_code_id, payment_type HAVING count(*) > 1))
               AS "*:unique_combination"
    FROM discrepancy_report
    UNION ALL BY NAME
    SELECT 'quality_flag_report' AS model, count(*) AS model_rows,
           count(*) - count(COLUMNS('^(report_year_month|vendor_id|rate_code_id|payment_type)$'))
               AS "\0:not_null",
           (SELECT count(*) FROM (SELECT 1 FROM quality_flag_report
            GROUP BY report_year_month, vendor_id, rate_code_id, payment_type HAVING count(*) > 1))
               AS "*:unique_combination"
    FROM quality_flag_report
)
SELECT model, split_part(label, ':', 1) AS column_name, split_part(label, ':', 2) AS check_name,
       model_rows, violations, if(violations = 0, 'pass', 'fail') AS status
FROM counts UNPIVOT (violations FOR label IN (COLUMNS(':')))
