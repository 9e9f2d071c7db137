-- Every figure of every view, one per row, for each selection in the table selected.
WITH sections AS (
    SELECT 'summary' AS section, filter_id, 1 AS position, {{headline_aggregates}} FROM selected GROUP BY filter_id
    UNION ALL BY NAME SELECT 'dropoff' AS section, * FROM ({{dropoff_view}})
    UNION ALL BY NAME SELECT 'atv' AS section, * FROM ({{transfer_size_view}})
    UNION ALL BY NAME SELECT 'failure' AS section, * FROM ({{failure_view}})
    UNION ALL BY NAME SELECT 'speed' AS section, * FROM ({{speed_view}})
    UNION ALL BY NAME SELECT 'trend' AS section, * EXCLUDE (anchor_at) FROM ({{trend_view}})
    UNION ALL BY NAME SELECT 'problems' AS section, * FROM ({{risk_view}}) WHERE position <= 3
), metrics (section, names) AS (
    VALUES ('summary', ['total_transactions', 'completed', 'completed_pct', 'failed', 'failed_pct', 'atv_usd']),
           ('dropoff', ['total_transactions', 'dropped_off', 'dropoff_rate_pct']),
           ('atv', ['completed_count', 'atv_usd']),
           ('failure', ['total', 'failed', 'failure_rate_pct']),
           ('speed', ['failure_rate_pct', 'atv_usd', 'count']),
           ('trend', ['atv_prior_30d', 'atv_last_30d', 'atv_change_pct']),
           ('problems', ['volume', 'atv_change_pct', 'failure_rate_pct', 'risk_score',
                         'est_recoverable_monthly_usd'])
), figures AS (
    FROM sections UNPIVOT INCLUDE NULLS (value FOR metric IN (
        COLUMNS(* EXCLUDE (filter_id, section, position, corridor, payout_method, delivery_speed_label))))
)
SELECT filter_id, section, position::INT AS position, corridor, payout_method, delivery_speed_label,
       metric, value::DOUBLE AS value
FROM figures JOIN metrics USING (section)
WHERE list_contains(names, metric)
