-- needs: flag_trips
WITH unpaired AS (FROM flag_trips WHERE NOT is_returned)
SELECT DISTINCT ON (refund.trip_id)
       refund.trip_id, refund.meter_on, refund.fare_amount, charge.trip_id AS charge_trip_id,
       (epoch_us(refund.meter_on) - epoch_us(charge.meter_on)) / 1e6 AS lag_seconds
FROM unpaired AS refund
LEFT JOIN unpaired AS charge
  ON charge.fare_amount = -refund.fare_amount
 AND charge.vendor_id = refund.vendor_id
 AND charge.meter_on_zone_id = refund.meter_on_zone_id
 AND charge.meter_off_zone_id = refund.meter_off_zone_id
 AND charge.meter_on BETWEEN refund.meter_on - to_hours(24) AND refund.meter_on
WHERE refund.fare_amount < 0
ORDER BY charge.meter_on DESC, charge.trip_id
