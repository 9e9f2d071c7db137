SELECT (row_number() OVER w)::INT AS position, corridor, payout_method, est_recoverable_monthly_usd,
       sum(est_recoverable_monthly_usd) OVER w AS cumulative_usd,
       cumulative_usd / sum(est_recoverable_monthly_usd) OVER () AS cumulative_share
FROM ({{problem_area_scores}})
WHERE est_recoverable_monthly_usd > 0
WINDOW w AS (ORDER BY est_recoverable_monthly_usd DESC, corridor, payout_method)
