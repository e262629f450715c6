-- needs: offending_codes
SELECT column_name, code AS key_value, count(*) AS row_count,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM offending_codes
WHERE check_name = 'relationships'
GROUP BY ALL
