-- needs: recompute_totals
-- Every record with its whole seconds, its unrounded speed, and why cleaning drops it, if it does.
WITH timed AS (
    SELECT *,
           (epoch(date_trunc('second', meter_off)) - epoch(date_trunc('second', meter_on)))::BIGINT
               AS seconds,
           trip_distance::DOUBLE / (nullif(seconds, 0) / 3600) AS speed,
           CASE WHEN coalesce(meter_on >= meter_off, true) THEN 'time_order'
                WHEN coalesce(trip_distance <= 0 OR trip_distance >= 500, true) THEN 'distance'
                WHEN coalesce(speed >= 100, true) THEN 'speed' END AS reason
    FROM recompute_totals
)
SELECT * REPLACE (coalesce(reason, if(row_number() OVER copies > 1, 'duplicate', NULL)) AS reason)
FROM timed
WINDOW copies AS (
    PARTITION BY trip_id, reason
    ORDER BY trip_distance DESC, passenger_count, rate_code_id, stored_flag, payment_type,
             fare_amount, extra_charges, tax_amount, tip_amount, tolls_amount,
             improvement_surcharge, congestion_surcharge, airport_fee, cbd_congestion_fee,
             meter_on_zone_id, meter_off_zone_id, total_amount)
