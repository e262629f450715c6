-- needs: trip_fact
SELECT vendor_id, vendor_name, count(*) AS total_trips,
       count(*) FILTER (is_suspicious) AS suspicious_trips,
       count(*) FILTER (is_returned) AS returned_trips,
       suspicious_trips / total_trips AS suspicious_rate,
       returned_trips / total_trips AS returned_rate
FROM trip_fact
GROUP BY vendor_id, vendor_name
