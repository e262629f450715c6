-- needs: raw_cells
SELECT file_month, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(DISTINCT if(number = 0, '0', value)) AS distinct_count,
       min(number) FILTER (NOT isnan(number)) AS min_value,
       max(number) FILTER (NOT isnan(number)) AS max_value
FROM (SELECT *, if(column_name = 'store_and_fwd_flag', NULL, try_cast(value AS DOUBLE)) AS number
      FROM raw_cells)
GROUP BY ALL
