-- needs: rows_seen_by_one_load
FROM {clean_trips with raw_trips = rows_seen_by_one_load}
