-- needs: backfilled_rows, clean_trips
SELECT date_trunc('month', meter_on)::TIMESTAMP AS report_year_month,
       count(fits) AS archive_rows,
       count(*) FILTER (NOT fits) AS rejected_rows,
       count(earlier_id) AS trips_before,
       count(trip_id) AS trips_after,
       sum(trip_distance) AS total_distance,
       sum(total_amount) AS total_amount
FROM (
    SELECT tpep_pickup_datetime AS meter_on, fits FROM judged_archive
    UNION ALL BY NAME SELECT meter_on, trip_id AS earlier_id FROM clean_trips
    UNION ALL BY NAME FROM {clean_trips with raw_trips = backfilled_rows}
)
GROUP BY ALL
