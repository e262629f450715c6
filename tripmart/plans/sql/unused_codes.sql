SELECT 'vendor_codes' AS code_table, id::VARCHAR AS code, description
FROM vendor_codes ANTI JOIN raw_trips ON id = vendorid
UNION ALL
SELECT 'rate_codes', id::VARCHAR, description FROM rate_codes ANTI JOIN raw_trips ON id = ratecodeid
UNION ALL
SELECT 'store_flags', flag, description
FROM store_flags ANTI JOIN raw_trips ON flag = store_and_fwd_flag
