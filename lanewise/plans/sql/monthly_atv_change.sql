WITH legacy_transactions AS (
    SELECT DISTINCT * FROM main.legacy_transactions
), months AS (
    SELECT corridor, date_trunc('month', initiated_at)::DATE AS month,
           count(*) AS completed_count, avg(amount_usd) AS atv_usd
    FROM (FROM processed_transactions UNION ALL BY NAME FROM ({{load_legacy_facts}}))
    WHERE is_completed AND corridor IS NOT NULL AND initiated_at IS NOT NULL
      AND amount_usd BETWEEN 0.01 AND 1000000
    GROUP BY ALL
)
SELECT m.*, p.atv_usd AS previous_atv_usd, 100 * (m.atv_usd - p.atv_usd) / p.atv_usd AS atv_change_pct
FROM months m LEFT JOIN months p ON p.corridor = m.corridor AND p.month + INTERVAL 1 MONTH = m.month
