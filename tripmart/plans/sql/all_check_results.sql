-- needs: source_quality_report, lookup_quality_report, model_quality_report, recent_assertions
SELECT 'source_quality_report' AS suite, 'raw_trips' AS table_name, column_name, check_name,
       (SELECT count(*) FROM raw_trips) AS checked_rows, violations, status
FROM source_quality_report
UNION ALL
SELECT 'lookup_quality_report', table_name, column_name, check_name,
       CASE table_name WHEN 'zone_lookup' THEN (SELECT count(*) FROM zone_lookup)
                       WHEN 'vendor_codes' THEN (SELECT count(*) FROM vendor_codes)
                       WHEN 'rate_codes' THEN (SELECT count(*) FROM rate_codes)
                       WHEN 'payment_codes' THEN (SELECT count(*) FROM payment_codes)
                       WHEN 'store_flags' THEN (SELECT count(*) FROM store_flags) END,
       violations, status
FROM lookup_quality_report
UNION ALL
SELECT 'model_quality_report', * FROM model_quality_report
UNION ALL
SELECT 'recent_assertions', '*', '*', * FROM recent_assertions
