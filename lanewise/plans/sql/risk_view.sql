-- Revenue risk per lane for each selection in the table selected.
WITH lanes AS (
    SELECT filter_id, corridor, payout_method, {{period_aggregates}},
           count(*) FILTER (period = 'last') AS begun,
           round_even(round(100.0 * count(*) FILTER (is_failed) / count(*) * 10, 7), 0) / 10 AS failure_rate_pct,
           100 * (mean_last - mean_prior) / mean_prior AS change
    FROM (SELECT *, {{period_columns}} FROM selected)
    WHERE payout_method IS NOT NULL
    GROUP BY filter_id, corridor, payout_method
)
SELECT filter_id, corridor, payout_method, count_last AS volume,
       round_even(round(change * 10, 7), 0) / 10 AS atv_change_pct, failure_rate_pct,
       round_even(round(greatest(-change, 0) * begun * (1 + failure_rate_pct / 100), 7), 0) AS risk_score,
       round_even(round(greatest(mean_prior - mean_last, 0) * count_last, 7), 0) AS est_recoverable_monthly_usd,
       row_number() OVER (PARTITION BY filter_id ORDER BY risk_score DESC, corridor, payout_method) AS position
FROM lanes
WHERE count_prior > 0 AND count_last > 0
