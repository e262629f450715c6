-- needs: enrich_zones
SELECT window_start, window_start + to_hours(1) AS window_end,
       ifnull(borough, 'No zone match') AS pickup_borough, count(*) AS pickups
FROM (SELECT pulocationid,
             time_bucket(to_minutes(15), tpep_pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
                 AS window_start
      FROM raw_trips
      WHERE tpep_pickup_datetime IS NOT NULL)
LEFT JOIN enrich_zones ON location_id = pulocationid
GROUP BY ALL
