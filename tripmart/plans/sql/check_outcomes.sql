-- needs: checked_records
-- One row per raw row and source check.
SELECT *, split_part(label, ':', 1) AS column_name, split_part(label, ':', 2) AS check_name
FROM checked_records UNPIVOT INCLUDE NULLS (violated FOR label IN (COLUMNS(':')))
