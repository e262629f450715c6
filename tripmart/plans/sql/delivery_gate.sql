-- needs: all_delivered_rows
SELECT file_month,
       count(DISTINCT row_no) AS row_count,
       count(DISTINCT row_no) FILTER (violated) AS violating_rows,
       count(DISTINCT label) FILTER (violated) AS failed_checks,
       if(failed_checks = 0, 'accepted', 'blocked') AS status
FROM {check_outcomes with raw_trips = all_delivered_rows}
GROUP BY file_month
