-- needs: check_outcomes
SELECT column_name, check_name, tpep_pickup_datetime AS pickup,
       CASE column_name WHEN 'vendorid' THEN vendorid::VARCHAR
                        WHEN 'ratecodeid' THEN ratecodeid::VARCHAR
                        WHEN 'store_and_fwd_flag' THEN store_and_fwd_flag
                        WHEN 'payment_type' THEN payment_type::VARCHAR
                        WHEN 'pulocationid' THEN pulocationid::VARCHAR
                        WHEN 'dolocationid' THEN dolocationid::VARCHAR END AS code
FROM check_outcomes
WHERE violated
