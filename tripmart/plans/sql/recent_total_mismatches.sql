-- needs: recent_records
SELECT trip_id, vendor_id, meter_on, payment_type,
       total_amount, calculated_total_amount, payment_discrepancy
FROM recent_records
WHERE total_amount <> calculated_total_amount
