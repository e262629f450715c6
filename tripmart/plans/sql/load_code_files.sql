-- needs: lookup_fields
SELECT table_name AS code_table,
       if(table_name = 'store_flags', fields[1], number::VARCHAR) AS code,
       fields[2] AS description
FROM lookup_fields
WHERE table_name IN ('vendor_codes', 'rate_codes', 'payment_codes', 'store_flags')
  AND len(fields) = 2 AND code IS NOT NULL
