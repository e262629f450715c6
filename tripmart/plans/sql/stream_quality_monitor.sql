-- needs: check_outcomes
SELECT tpep_pickup_datetime::DATE AS date, vendorid AS vendor_id,
       count(DISTINCT row_no) AS row_count,
       count(DISTINCT row_no) FILTER (violated AND check_name = 'not_null') AS null_rows,
       count(DISTINCT row_no) FILTER (violated AND check_name = 'relationships') AS orphan_rows,
       count(DISTINCT row_no) FILTER (violated) AS violating_rows,
       violating_rows / row_count AS violation_share
FROM check_outcomes
GROUP BY date, vendor_id
