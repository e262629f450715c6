-- needs: rides
SELECT * EXCLUDE (fares, totals), list_sum(fares) AS fare_sum, list_sum(totals) AS total_sum
FROM rides
WHERE list_count(fares) = 2 AND fare_sum = 0
