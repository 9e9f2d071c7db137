FROM ({{failure_by_corridor_method}})
PIVOT (max(failure_rate_pct)
       FOR payout_method IN ('bank_transfer', 'cash_pickup', 'mobile_wallet', 'unknown') GROUP BY corridor)
