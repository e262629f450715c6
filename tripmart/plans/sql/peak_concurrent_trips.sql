-- needs: clean_trips
WITH levels AS (
    SELECT moment, change, sum(change) OVER (ORDER BY moment) AS under_way
    FROM (SELECT unnest([meter_on, meter_off]) AS moment, unnest([1, -1]) AS change FROM clean_trips)
)
SELECT moment::DATE AS date, count(*) AS pickups, max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM levels
WHERE change = 1
GROUP BY ALL
