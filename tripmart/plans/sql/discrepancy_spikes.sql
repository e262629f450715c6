-- needs: clean_trips
WITH days AS (
    SELECT vendor_id, meter_on::DATE AS date, count(*) AS trips,
           count(*) FILTER (payment_discrepancy IS DISTINCT FROM 0) AS wrong
    FROM clean_trips
    WHERE vendor_id IS NOT NULL
    GROUP BY ALL
)
SELECT day.vendor_id, day.date, day.trips AS total_trips,
       day.wrong / day.trips AS discrepancy_share,
       sum(past.wrong) / sum(past.trips) AS baseline_share,
       coalesce(day.trips >= 10 AND 5 * day.wrong * sum(past.trips)
                > day.trips * (5 * sum(past.wrong) + sum(past.trips)), false) AS is_spike
FROM days AS day
LEFT JOIN days AS past ON past.vendor_id = day.vendor_id AND day.date - past.date BETWEEN 1 AND 28
GROUP BY day.vendor_id, day.date, day.trips, day.wrong
