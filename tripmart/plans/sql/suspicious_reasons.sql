-- needs: stage_trips
SELECT vendor_id, count(*) AS row_count,
       count(*) FILTER (is_empty) AS zero_passengers,
       count(*) FILTER (is_parked) AS no_distance,
       count(*) FILTER (is_unpaid) AS no_fare,
       count(*) FILTER (is_empty OR is_parked OR is_unpaid) AS suspicious_rows
FROM (SELECT vendor_id, passenger_count = 0 AS is_empty, coalesce(trip_distance, 0) <= 0 AS is_parked,
             coalesce(fare_amount, 0) = 0 AND payment_type <> 3 AS is_unpaid
      FROM stage_trips)
GROUP BY ALL
