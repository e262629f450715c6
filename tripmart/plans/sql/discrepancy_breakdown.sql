-- needs: trip_fact
SELECT dimension, code, label, count(*) AS total_trips,
       count(*) FILTER (payment_discrepancy IS DISTINCT FROM 0) AS trips_with_discrepancy,
       trips_with_discrepancy / total_trips AS discrepancy_ratio,
       min(payment_discrepancy) AS min_payment_discrepancy,
       max(payment_discrepancy) AS max_payment_discrepancy
FROM (SELECT *, unnest(['vendor', 'rate_code', 'payment_type']) AS dimension,
             unnest([vendor_id, rate_code_id, payment_type]) AS code,
             unnest([vendor_name, rate_code_description, payment_type_description]) AS label
      FROM trip_fact)
GROUP BY dimension, code, label
