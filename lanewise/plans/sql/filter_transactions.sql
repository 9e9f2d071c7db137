SELECT transaction_id, corridor, payout_method, status, initiated_at, amount_usd
FROM processed_transactions
WHERE payout_method IN ('cash_pickup', 'mobile_wallet') AND status IN ('completed', 'failed')
  AND coalesce(initiated_at::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-02-15', true)
  AND coalesce(amount_usd BETWEEN 50 AND 500, true)
