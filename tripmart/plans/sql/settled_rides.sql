-- needs: arrived_trips
-- The n-th refund of a fare is paired with the n-th charge of the opposite fare.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ride, is_refund, fare_amount ORDER BY place) AS turn
    FROM (
        SELECT *, (vendor_id, meter_on, meter_off, meter_on_zone_id, meter_off_zone_id)::VARCHAR AS ride,
               coalesce(least(fare_amount, total_amount) < 0, false) AS is_refund,
               row_number() OVER (ORDER BY file_month, total_amount NULLS FIRST, trip_id) AS place
        FROM arrived_trips
    )
),
paired AS (
    SELECT t.*, other.trip_id IS NULL AS is_open, is_open AND NOT t.is_refund AS stands
    FROM numbered t
    LEFT JOIN numbered other
      ON other.ride = t.ride AND other.turn = t.turn AND other.is_refund <> t.is_refund
     AND other.fare_amount = -t.fare_amount
)
SELECT vendor_id, meter_on, meter_off, meter_on_zone_id, meter_off_zone_id, count(*) AS n,
       count(*) FILTER (is_open AND is_refund) AS open_refunds,
       last(trip_id ORDER BY place) FILTER (stands) AS trip_id,
       if(bool_or(stands), last(total_amount ORDER BY place) FILTER (stands), 0)::DECIMAL(8, 2)
           AS settled_amount,
       sum(total_amount) AS net_amount
FROM paired
GROUP BY ALL
