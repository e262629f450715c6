-- needs: raw_cells
WITH both_sides AS (
    SELECT file_month, column_name, value, true AS is_new FROM {raw_cells with raw_trips = inbox_trips}
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT file_month) FROM inbox_trips)), column_name, value, false
    FROM raw_cells
),
shares AS (
    SELECT file_month, column_name,
           count(*) FILTER (is_new) AS new_rows,
           count(*) FILTER (NOT is_new) AS old_rows,
           new_rows / sum(new_rows) OVER side AS new_share,
           old_rows / greatest(sum(old_rows) OVER side, 1) AS old_share
    FROM both_sides
    WHERE column_name IN ('vendorid', 'passenger_count', 'ratecodeid', 'store_and_fwd_flag',
                          'pulocationid', 'dolocationid', 'payment_type')
    GROUP BY file_month, column_name, value
    WINDOW side AS (PARTITION BY file_month, column_name)
)
SELECT file_month, column_name,
       sum(abs(new_share - old_share)) / 2 AS drift,
       count(*) FILTER (old_rows = 0) AS new_values,
       sum(if(old_rows = 0, new_rows, 0))::BIGINT AS new_value_rows
FROM shares
GROUP BY ALL
