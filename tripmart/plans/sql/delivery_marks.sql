-- needs: valid_records
-- The mark before each delivery. A skipped row is older than the mark, so it cannot have moved it.
SELECT d.file_month, max(meter_on) AS mark, coalesce(mark - to_days(35), '-infinity') AS cutoff
FROM (SELECT DISTINCT file_month FROM raw_trips) AS d
LEFT JOIN valid_records v ON v.file_month < d.file_month
GROUP BY d.file_month
