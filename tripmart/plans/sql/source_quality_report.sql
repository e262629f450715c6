-- needs: checked_records
SELECT split_part(label, ':', 1) AS column_name, split_part(label, ':', 2) AS check_name,
       violations, if(violations = 0, 'pass', 'fail') AS status
FROM (SELECT count(nullif(COLUMNS(':'), false)) FROM checked_records)
UNPIVOT (violations FOR label IN (COLUMNS(*)))
