WITH counted AS (
    SELECT *, received_at > completed_at + INTERVAL 24 HOUR AS is_late
    FROM ({{distinct_reports}})
    WHERE status = 'completed' AND completed_at IS NOT NULL
    QUALIFY event_seq = min(event_seq) OVER (PARTITION BY transaction_id)
)
SELECT corridor, completed_at::DATE AS completed_date,
       count(*) FILTER (NOT is_late) AS payouts, count(*) FILTER (is_late) AS late_payouts,
       coalesce(sum(amount_usd) FILTER (amount_is_valid AND NOT is_late), 0) AS paid_usd,
       coalesce(sum(amount_usd) FILTER (amount_is_valid AND is_late), 0) AS late_usd
FROM counted
GROUP BY ALL
