-- needs: unused_codes
WITH keys(table_name, column_name, entries) AS (
    SELECT 'zone_lookup', 'locationid', list(locationid::VARCHAR) FROM zone_lookup
    UNION ALL SELECT 'vendor_codes', 'id', list(id::VARCHAR) FROM vendor_codes
    UNION ALL SELECT 'rate_codes', 'id', list(id::VARCHAR) FROM rate_codes
    UNION ALL SELECT 'payment_codes', 'id', list(id::VARCHAR) FROM payment_codes
    UNION ALL SELECT 'store_flags', 'flag', list(flag) FROM store_flags
),
required AS (
    FROM keys
    UNION ALL SELECT 'zone_lookup', 'borough', list(borough) FROM zone_lookup
    UNION ALL SELECT 'zone_lookup', 'zone', list(zone) FROM zone_lookup
    UNION ALL SELECT 'zone_lookup', 'service_zone', list(service_zone) FROM zone_lookup
),
results AS (
    SELECT table_name, column_name, 'not_null' AS check_name,
           coalesce(len(entries) - list_count(entries), 0) AS violations
    FROM required
    UNION ALL
    SELECT table_name, column_name, 'unique',
           coalesce(len([n FOR n IN map_values(list_histogram(entries)) IF n > 1]), 0)
    FROM keys
    UNION ALL
    SELECT table_name, column_name, 'relationships',
           (SELECT count(*) FROM unused_codes WHERE code_table = table_name)
    FROM keys
    WHERE table_name IN ('vendor_codes', 'rate_codes', 'store_flags')
)
SELECT *, if(violations = 0, 'pass', 'fail') AS status FROM results
