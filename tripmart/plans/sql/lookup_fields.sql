-- The records of the lookup files, each split into a list of unquoted fields.
SELECT replace(file_name, '.csv', '') AS table_name,
       [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(
            separator || line_text, separator || '("(?:[^"]|"")*"|[^' || separator || ']*)', 1)]
           AS fields,
       if(regexp_full_match(fields[1], '[+-]?[0-9]+'), try_cast(fields[1] AS BIGINT), NULL) AS number
FROM (SELECT *, if(file_name = 'zone_lookup.csv', ',', ';') AS separator FROM lookup_lines)
WHERE line_no <> 1 AND line_text <> ''
