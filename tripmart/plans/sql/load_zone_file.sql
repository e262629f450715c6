-- needs: lookup_fields
SELECT number AS locationid, fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM lookup_fields
WHERE table_name = 'zone_lookup' AND len(fields) = 4 AND number IS NOT NULL
