-- needs: check_outcomes
SELECT file_month, column_name, check_name,
       count(*) FILTER (violated) AS violations, violations / count(*) AS violation_share
FROM check_outcomes
GROUP BY file_month, column_name, check_name
HAVING violations > 0
