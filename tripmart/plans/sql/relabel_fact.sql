-- needs: next_zone_lookup
FROM {trip_fact with zone_lookup = next_zone_lookup}
