SELECT corridor, count(*) AS transactions,
       nullif(corr((delivery_speed_label = 'instant')::INT, is_failed::INT), 'nan') AS corr_instant_failed,
       nullif(corr((delivery_speed_label = 'instant')::INT, amount_usd), 'nan') AS corr_instant_amount,
       nullif(corr(amount_usd, is_failed::INT), 'nan') AS corr_amount_failed
FROM processed_transactions
WHERE amount_is_valid AND amount_usd IS NOT NULL AND delivery_speed_label <> 'unknown'
GROUP BY corridor
