-- Every raw row, numbered, with one column per source check that is true if the row breaks it.
SELECT *,
       row_number() OVER () AS row_no,
       vendorid IS NULL AS "vendorid:not_null",
       tpep_pickup_datetime IS NULL AS "tpep_pickup_datetime:not_null",
       tpep_dropoff_datetime IS NULL AS "tpep_dropoff_datetime:not_null",
       passenger_count IS NULL AND payment_type <> 0 AS "passenger_count:not_null",
       trip_distance IS NULL AS "trip_distance:not_null",
       ratecodeid IS NULL AND payment_type <> 0 AS "ratecodeid:not_null",
       store_and_fwd_flag IS NULL AND payment_type <> 0 AS "store_and_fwd_flag:not_null",
       pulocationid IS NULL AS "pulocationid:not_null",
       dolocationid IS NULL AS "dolocationid:not_null",
       payment_type IS NULL AS "payment_type:not_null",
       fare_amount IS NULL AS "fare_amount:not_null",
       extra IS NULL AS "extra:not_null",
       mta_tax IS NULL AS "mta_tax:not_null",
       tip_amount IS NULL AS "tip_amount:not_null",
       tolls_amount IS NULL AS "tolls_amount:not_null",
       improvement_surcharge IS NULL AS "improvement_surcharge:not_null",
       congestion_surcharge IS NULL AND payment_type <> 0 AS "congestion_surcharge:not_null",
       airport_fee IS NULL AND payment_type <> 0 AS "airport_fee:not_null",
       cbd_congestion_fee IS NULL AS "cbd_congestion_fee:not_null",
       total_amount IS NULL AS "total_amount:not_null",
       vendorid NOT IN (1, 2, 6, 7) AS "vendorid:accepted_values",
       ratecodeid NOT IN (1, 2, 3, 4, 5, 6, 99) AS "ratecodeid:accepted_values",
       store_and_fwd_flag NOT IN ('Y', 'N') AS "store_and_fwd_flag:accepted_values",
       payment_type NOT IN (0, 1, 2, 3, 4, 5, 6) AS "payment_type:accepted_values",
       vendorid IS NOT NULL AND vendorid NOT IN (SELECT id FROM vendor_codes)
           AS "vendorid:relationships",
       ratecodeid IS NOT NULL AND ratecodeid NOT IN (SELECT id FROM rate_codes)
           AS "ratecodeid:relationships",
       store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN (SELECT flag FROM store_flags)
           AS "store_and_fwd_flag:relationships",
       payment_type IS NOT NULL AND payment_type NOT IN (SELECT id FROM payment_codes)
           AS "payment_type:relationships",
       pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT locationid FROM zone_lookup)
           AS "pulocationid:relationships",
       dolocationid IS NOT NULL AND dolocationid NOT IN (SELECT locationid FROM zone_lookup)
           AS "dolocationid:relationships",
       passenger_count < 0 AS "passenger_count:not_negative",
       trip_distance < 0 AS "trip_distance:not_negative",
       year(tpep_pickup_datetime) < 1970 AS "tpep_pickup_datetime:not_before_date",
       year(tpep_dropoff_datetime) < 1970 AS "tpep_dropoff_datetime:not_before_date"
FROM raw_trips
