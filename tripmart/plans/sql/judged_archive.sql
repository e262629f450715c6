-- The archive without NaN, and whether each row fits the types of the staged trips.
WITH without_nan AS (
    SELECT if(COLUMNS(*)::VARCHAR = 'nan' AND typeof(COLUMNS(*)) = 'DOUBLE', NULL, COLUMNS(*))
    FROM archive_trips
),
in_cents AS (
    SELECT *,
           [round(part * 100) FOR part IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount,
               improvement_surcharge, congestion_surcharge, airport_fee]] AS parts,
           parts || [list_sum(parts), round(trip_distance * 100), round(total_amount * 100)] AS cents
    FROM without_nan
)
SELECT * EXCLUDE (parts, cents),
       coalesce(list_max([abs(number) FOR number IN cents]), 0) < 1e8
           AND try_cast(passenger_count AS SMALLINT) IS NOT DISTINCT FROM passenger_count
           AND try_cast(ratecodeid AS BIGINT) IS NOT DISTINCT FROM ratecodeid AS fits
FROM in_cents
