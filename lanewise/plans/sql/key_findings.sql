WITH overall AS (
    SELECT {{period_aggregates}} FROM ({{period_rows}})
), sizeable AS (
    SELECT coalesce(corridor, payout_method) AS subject
    FROM processed_transactions
    GROUP BY GROUPING SETS (corridor, payout_method)
    HAVING 100 * count(*) >= (SELECT count(*) FROM processed_transactions)
), compared AS (
    FROM (SELECT 'atv_change_pct' AS figure, corridor AS subject, atv_change_pct AS value FROM ({{atv_trend_30v30}})
          UNION ALL SELECT 'dropoff_rate_pct', corridor, dropoff_rate_pct FROM ({{dropoff_by_corridor}})
          UNION ALL SELECT 'atv_usd', payout_method, atv_usd FROM ({{atv_by_payout_method}}))
    SEMI JOIN sizeable USING (subject)
), worst AS (
    SELECT subject AS corridor FROM compared WHERE figure = 'dropoff_rate_pct' ORDER BY value DESC, subject LIMIT 3
), findings AS (
    SELECT unnest(['paid_value_change_pct', 'paid_count_change_pct', 'atv_change_pct']) AS finding, 'all' AS subject,
           round_even(round(1000 * (unnest([mean_last * count_last / (mean_prior * count_prior),
                                            count_last / nullif(count_prior, 0),
                                            mean_last / mean_prior]) - 1), 7), 0) / 10 AS value
    FROM overall
    UNION ALL
    SELECT 'lowest_' || figure, first(subject ORDER BY value, subject), min(value) FROM compared GROUP BY figure
    UNION ALL
    SELECT 'highest_' || figure, first(subject ORDER BY value DESC, subject), max(value) FROM compared GROUP BY figure
    UNION ALL
    SELECT 'recoverable_monthly_usd', corridor || ' by ' || payout_method, est_recoverable_monthly_usd
    FROM ({{top_problem_areas}})
    UNION ALL
    SELECT 'recoverable_monthly_usd', 'top lanes together', sum(est_recoverable_monthly_usd)
    FROM ({{top_problem_areas}})
    UNION ALL
    SELECT 'failure_times_bank', corridor || ' by ' || payout_method, round_even(round(times_bank * 10, 7), 0) / 10
    FROM ({{method_failure_vs_bank}}) SEMI JOIN worst USING (corridor)
    WHERE payout_method IN (FROM sizeable)
)
FROM findings
WHERE value IS NOT NULL
