-- needs: all_delivered_rows
SELECT date_trunc('month', meter_on)::TIMESTAMP AS report_year_month,
       count(*) AS cleaned_rows, count(*) AS fact_rows, count(DISTINCT trip_id) AS distinct_trip_ids,
       count(*) FILTER (is_returned) AS returned_trips, sum(total_amount) AS total_amount
FROM {flag_trips with raw_trips = all_delivered_rows}
GROUP BY ALL
