-- The dashboard's headline figures, as select-list items.
count(transaction_id) AS total_transactions,
count(*) FILTER (is_completed) AS completed,
round_even(round(100.0 * completed / nullif(total_transactions, 0) * 10, 7), 0) / 10 AS completed_pct,
count(*) FILTER (is_failed) AS failed,
round_even(round(100.0 * failed / nullif(total_transactions, 0) * 10, 7), 0) / 10 AS failed_pct,
round_even(round(avg(paid_usd) * 100, 7), 0) / 100 AS atv_usd
