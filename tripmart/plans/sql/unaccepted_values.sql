-- needs: offending_codes
SELECT column_name, code AS bad_value, count(*) AS row_count
FROM offending_codes
WHERE check_name = 'accepted_values'
GROUP BY ALL
