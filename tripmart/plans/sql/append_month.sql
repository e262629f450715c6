-- needs: all_delivered_rows
FROM all_delivered_rows
