-- needs: rows_seen_by_one_load
FROM {trip_fact with raw_trips = rows_seen_by_one_load}
