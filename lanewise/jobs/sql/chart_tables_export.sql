SELECT 'dropoff_by_corridor' AS dataset, count(*) AS row_count,
       coalesce(sum(dropoff_rate_pct), 0) AS control_total
FROM ({{dropoff_by_corridor}})
UNION ALL
SELECT 'atv_by_payout_method', count(*), coalesce(sum(atv_usd), 0) FROM ({{atv_by_payout_method}})
UNION ALL
SELECT 'atv_trend_long', count(*), coalesce(sum(atv_usd), 0) FROM ({{atv_trend_long}})
UNION ALL
SELECT 'failure_heatmap', count(*),
       coalesce(sum(list_sum([bank_transfer, cash_pickup, mobile_wallet, "unknown"])), 0)
FROM ({{failure_heatmap}})
UNION ALL
SELECT 'speed_failure_atv', count(*), coalesce(sum(failure_rate_pct), 0) FROM ({{speed_failure_atv}})
UNION ALL
SELECT 'top_problem_areas', count(*), coalesce(sum(risk_score), 0) FROM ({{top_problem_areas}})
