-- needs: rows_seen_by_one_load
FROM {daily_totals_by_zone with raw_trips = rows_seen_by_one_load}
