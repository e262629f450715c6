-- needs: rows_seen_by_one_load
SELECT 'daily_totals_by_zone' AS report, * FROM {daily_totals_by_zone with raw_trips = rows_seen_by_one_load}
UNION ALL BY NAME
SELECT 'weekly_totals_by_zone' AS report, * FROM {weekly_totals_by_zone with raw_trips = rows_seen_by_one_load}
UNION ALL BY NAME
SELECT 'totals_by_hour' AS report, * FROM {totals_by_hour with raw_trips = rows_seen_by_one_load}
UNION ALL BY NAME
SELECT 'totals_by_weekday' AS report, * FROM {totals_by_weekday with raw_trips = rows_seen_by_one_load}
UNION ALL BY NAME
SELECT 'discrepancy_report' AS report, * FROM {discrepancy_report with raw_trips = rows_seen_by_one_load}
UNION ALL BY NAME
SELECT 'quality_flag_report' AS report, * FROM {quality_flag_report with raw_trips = rows_seen_by_one_load}
