WITH gaps AS (
    SELECT *, initiated_at > lag(initiated_at) OVER (PARTITION BY sender_id, corridor ORDER BY initiated_at)
                             + INTERVAL 30 MINUTE AS starts_burst
    FROM processed_transactions
    WHERE sender_id IS NOT NULL AND initiated_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (
                  PARTITION BY sender_id, corridor ORDER BY initiated_at) AS burst
    FROM gaps
)
SELECT sender_id, corridor, min(initiated_at) AS started_at, max(initiated_at) AS ended_at,
       count(*) AS transfers, count(*) FILTER (is_failed) AS failed,
       sum(amount_usd) FILTER (amount_is_valid) AS total_usd,
       max(amount_usd) FILTER (amount_is_valid) AS largest_usd
FROM numbered
GROUP BY sender_id, corridor, burst
HAVING count(*) > 1
