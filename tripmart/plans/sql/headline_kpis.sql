-- needs: clean_trips
SELECT count(*) AS total_trips,
       sum(total_amount) AS total_amount, sum(tip_amount) AS total_tip_amount
FROM clean_trips
