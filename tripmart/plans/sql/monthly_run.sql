-- needs: all_delivered_rows, rows_seen_by_one_load
FROM {full_build with raw_trips = rows_seen_by_one_load}
WHERE model NOT IN ('stage_trips', 'recompute_totals')
UNION ALL
SELECT unnest(['stage_trips', 'recompute_totals']), count(*), sum(total_amount)
FROM {stage_trips with raw_trips = all_delivered_rows}
