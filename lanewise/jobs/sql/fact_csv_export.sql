SELECT corridor, count(*) AS row_count, count(*) FILTER (is_completed) AS completed_count,
       coalesce(sum(amount_usd) FILTER (amount_is_valid), 0) AS valid_amount_usd,
       coalesce(sum(length(memo)), 0)::BIGINT AS memo_chars, max(completed_at) AS latest_completed_at
FROM processed_transactions
GROUP BY corridor
