-- needs: judged_records
SELECT * EXCLUDE (calculated_total_amount, payment_discrepancy, seconds, speed)
FROM judged_records
WHERE reason IS NOT NULL
