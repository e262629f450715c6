-- needs: delivery_marks
SELECT raw_trips.* FROM raw_trips JOIN delivery_marks USING (file_month)
WHERE tpep_pickup_datetime::DATE >= cutoff
