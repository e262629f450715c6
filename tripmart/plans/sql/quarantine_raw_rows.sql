-- needs: check_outcomes
SELECT * EXCLUDE (row_no)
FROM (
    SELECT * EXCLUDE (label, violated, column_name, check_name),
           string_agg(label, ',' ORDER BY label) AS failed_checks
    FROM check_outcomes
    WHERE violated
    GROUP BY ALL
)
