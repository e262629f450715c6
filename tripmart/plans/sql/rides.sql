-- needs: clean_trips
-- Each ride with the fares and the totals of its trips.
SELECT vendor_id, COLUMNS('^meter_'), list(fare_amount) AS fares, list(total_amount) AS totals
FROM clean_trips
GROUP BY ALL
