-- The staged trips, each still with the delivery that brought it.
SELECT md5(concat(vendorid, '-', tpep_pickup_datetime, '-', tpep_dropoff_datetime, '-',
                  pulocationid, '-', dolocationid, '-', total_amount)) AS trip_id,
       vendorid AS vendor_id,
       tpep_pickup_datetime AS meter_on,
       tpep_dropoff_datetime AS meter_off,
       passenger_count::SMALLINT AS passenger_count,
       (round(trip_distance * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS trip_distance,
       ratecodeid AS rate_code_id,
       store_and_fwd_flag AS stored_flag,
       pulocationid AS meter_on_zone_id,
       dolocationid AS meter_off_zone_id,
       payment_type,
       (round(fare_amount * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS fare_amount,
       (round(extra * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS extra_charges,
       (round(mta_tax * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS tax_amount,
       (round(tip_amount * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS tip_amount,
       (round(tolls_amount * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS tolls_amount,
       (round(improvement_surcharge * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS improvement_surcharge,
       (round(congestion_surcharge * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS congestion_surcharge,
       (round(airport_fee * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS airport_fee,
       (round(cbd_congestion_fee * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS cbd_congestion_fee,
       (round(total_amount * 100)::BIGINT * 0.01)::DECIMAL(8,2) AS total_amount,
       file_month
FROM raw_trips
