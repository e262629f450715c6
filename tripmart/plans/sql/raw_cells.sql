-- One row per raw row and column, with the value as text.
FROM (SELECT file_month, COLUMNS(* EXCLUDE (file_month))::VARCHAR FROM raw_trips)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
