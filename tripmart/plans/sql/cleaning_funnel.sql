-- needs: judged_records
SELECT date_trunc('month', meter_on)::TIMESTAMP AS report_year_month, vendor_id,
       count(*) AS raw_rows,
       count(*) FILTER (reason = 'time_order') AS dropped_time_order,
       count(*) FILTER (reason = 'distance') AS dropped_distance,
       count(*) FILTER (reason = 'speed') AS dropped_speed,
       count(*) FILTER (reason = 'duplicate') AS dropped_duplicate,
       count(*) FILTER (reason IS NULL) AS kept_rows
FROM judged_records
GROUP BY ALL
