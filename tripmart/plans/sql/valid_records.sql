-- needs: staged_records
-- The staged records that pass the cleaning rules, repeats included, with their delivery.
FROM staged_records
WHERE meter_on < meter_off
  AND trip_distance BETWEEN 0.01 AND 499.99
  AND trip_distance::DOUBLE
      / ((epoch(date_trunc('second', meter_off)) - epoch(date_trunc('second', meter_on))) / 3600)
      < 100
