SELECT min(initiated_at)::DATE AS min_date, max(initiated_at)::DATE AS max_date,
       coalesce(min(amount_usd) FILTER (amount_is_valid), 0) AS min_amount_usd,
       coalesce(max(amount_usd) FILTER (amount_is_valid), 2500) AS max_amount_usd,
       greatest(max_amount_usd, 1) AS slider_max_usd
FROM processed_transactions
