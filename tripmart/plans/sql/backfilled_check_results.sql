-- needs: all_delivered_rows
-- All checks once the history, the inbox and the archive are in and everything is rebuilt.
WITH all_rows AS {backfilled_rows with raw_trips = all_delivered_rows}
FROM {all_check_results with raw_trips = all_rows}
