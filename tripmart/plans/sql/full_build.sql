-- needs: daily_totals_by_zone, weekly_totals_by_zone, totals_by_hour, totals_by_weekday
-- needs: discrepancy_report, quality_flag_report
SELECT 'stage_trips' AS model, count(*) AS row_count, sum(total_amount) AS total_amount
FROM stage_trips
UNION ALL SELECT 'recompute_totals', count(*), sum(total_amount) FROM recompute_totals
UNION ALL SELECT 'clean_trips', count(*), sum(total_amount) FROM clean_trips
UNION ALL SELECT 'flag_trips', count(*), sum(total_amount) FROM flag_trips
UNION ALL SELECT 'enrich_zones', count(*), NULL FROM enrich_zones
UNION ALL SELECT 'trip_fact', count(*), sum(total_amount) FROM trip_fact
UNION ALL SELECT 'daily_totals_by_zone', count(*), sum(total_amount) FROM daily_totals_by_zone
UNION ALL SELECT 'weekly_totals_by_zone', count(*), sum(total_amount) FROM weekly_totals_by_zone
UNION ALL SELECT 'totals_by_hour', count(*), sum(total_amount) FROM totals_by_hour
UNION ALL SELECT 'totals_by_weekday', count(*), sum(total_amount) FROM totals_by_weekday
UNION ALL SELECT 'discrepancy_report', count(*), NULL FROM discrepancy_report
UNION ALL SELECT 'quality_flag_report', count(*), NULL FROM quality_flag_report
