-- needs: clean_trips
SELECT vendor_id,
       CASE WHEN total_amount IS NULL THEN 'no_total'
            WHEN list_sum([payment_discrepancy, congestion_surcharge, airport_fee,
                           cbd_congestion_fee]) = 0 THEN 'double_surcharge'
            WHEN list_count([fare_amount, extra_charges, tax_amount, tip_amount, tolls_amount,
                             improvement_surcharge, congestion_surcharge, airport_fee,
                             cbd_congestion_fee]) < 9 THEN 'missing_breakdown'
            WHEN payment_discrepancy > 0 THEN 'unmapped_fee'
            ELSE 'other' END AS cause,
       count(*) AS total_trips,
       sum(payment_discrepancy) AS net_discrepancy,
       sum(abs(payment_discrepancy)) AS absolute_discrepancy
FROM clean_trips
WHERE payment_discrepancy IS DISTINCT FROM 0
GROUP BY ALL
