-- needs: refresh_fact, next_zone_lookup
WITH labels AS (
    SELECT meter_on_zone_id, meter_on,
           [ifnull(borough, 'No zone match'), ifnull(zone, 'No zone match')] AS new_labels,
           if(meter_on::DATE < (SELECT max(meter_on) - to_days(35) FROM clean_trips),
              [pickup_borough, pickup_zone], new_labels) AS stored_labels
    FROM refresh_fact
    LEFT JOIN {enrich_zones with zone_lookup = next_zone_lookup} ON location_id = meter_on_zone_id
)
SELECT meter_on_zone_id, stored_labels[1] AS pickup_borough, stored_labels[2] AS pickup_zone,
       count(*) AS total_trips, min(meter_on) AS first_pickup, max(meter_on) AS last_pickup,
       bool_or(stored_labels <> new_labels) AS is_outdated
FROM labels
GROUP BY ALL
