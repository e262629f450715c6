-- needs: trip_fact
SELECT row_number() OVER (ORDER BY count(*) DESC, pickup_borough, pickup_zone) AS zone_rank,
       pickup_borough, pickup_zone, count(*) AS total_trips,
       count(*) / (SELECT count(*) FROM trip_fact) AS trip_share
FROM trip_fact
GROUP BY pickup_borough, pickup_zone
QUALIFY zone_rank <= 10
