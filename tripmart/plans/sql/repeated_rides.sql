-- needs: rides
SELECT * EXCLUDE (fares, totals),
       len(totals) AS n,
       len([total FOR total IN totals IF total > 0]) AS charges,
       len([total FOR total IN totals IF total < 0]) AS refunds,
       list_sum(totals) AS net_amount,
       list_max(totals) AS largest_amount
FROM rides
WHERE n > 1
