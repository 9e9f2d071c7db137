-- The stored facts with paid_usd, which is null unless the row is paid, as a selection numbered 0.
SELECT 0 AS filter_id, *, CASE WHEN is_completed AND amount_is_valid THEN amount_usd END AS paid_usd
FROM processed_transactions
