-- needs: flag_trips
SELECT trip_id, date_trunc('month', meter_on)::TIMESTAMP AS report_year_month,
       vendor_id, is_suspicious, is_returned, total_amount, payment_discrepancy,
       count(*) OVER stratum AS stratum_trips,
       stratum_trips / least(stratum_trips, 20) AS weight
FROM flag_trips
WINDOW stratum AS (PARTITION BY date_trunc('month', meter_on), vendor_id, is_suspicious, is_returned)
QUALIFY row_number() OVER (stratum ORDER BY trip_id) <= 20
