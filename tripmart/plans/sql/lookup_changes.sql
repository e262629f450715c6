-- needs: load_zone_file, load_code_files
WITH entries(is_new, table_name, key_value, labels) AS (
    SELECT false, 'zone_lookup', locationid::VARCHAR, to_json(struct_pack(borough, zone, service_zone))
    FROM zone_lookup
    UNION ALL SELECT false, 'vendor_codes', id, to_json(struct_pack(description)) FROM vendor_codes
    UNION ALL SELECT false, 'rate_codes', id, to_json(struct_pack(description)) FROM rate_codes
    UNION ALL SELECT false, 'payment_codes', id, to_json(struct_pack(description)) FROM payment_codes
    UNION ALL SELECT false, 'store_flags', flag, to_json(struct_pack(description)) FROM store_flags
    UNION ALL SELECT true, code_table, code, to_json(struct_pack(description)) FROM load_code_files
    UNION ALL
    SELECT true, 'zone_lookup', locationid, to_json(struct_pack(borough, zone, service_zone))
    FROM load_zone_file
),
cells AS (
    SELECT unnest(['vendor_codes', 'rate_codes', 'payment_codes', 'store_flags', 'zone_lookup',
                   'zone_lookup']) AS table_name,
           unnest([vendorid::VARCHAR, ratecodeid::VARCHAR, payment_type::VARCHAR, store_and_fwd_flag,
                   pulocationid::VARCHAR, dolocationid::VARCHAR]) AS key_value
    FROM raw_trips
),
compared AS (
    SELECT table_name, key_value,
           count(*) FILTER (is_new) AS new_entries,
           min(json_merge_patch('{}', labels)::VARCHAR) FILTER (NOT is_new) AS old_labels,
           min(json_merge_patch('{}', labels)::VARCHAR) FILTER (is_new) AS new_labels
    FROM entries
    GROUP BY ALL
)
SELECT table_name, key_value,
       CASE WHEN new_entries > 1 THEN 'repeated' WHEN old_labels IS NULL THEN 'added'
            WHEN new_labels IS NULL THEN 'dropped' ELSE 'relabelled' END AS change,
       old_labels, new_labels, count(cells.key_value) AS uses
FROM compared
LEFT JOIN cells USING (table_name, key_value)
WHERE new_entries > 1 OR old_labels IS DISTINCT FROM new_labels
GROUP BY ALL
