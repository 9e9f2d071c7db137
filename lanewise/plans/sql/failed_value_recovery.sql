WITH marked AS (
    SELECT *, CASE WHEN amount_is_valid THEN amount_usd END AS usd, row_number() OVER in_order AS place,
           coalesce(sender_id IS NOT NULL AND lag(is_failed) OVER in_order
                    AND initiated_at <= lag(initiated_at) OVER in_order + INTERVAL 7 DAYS, false) AS is_retry
    FROM processed_transactions
    WINDOW in_order AS (PARTITION BY sender_id, corridor ORDER BY initiated_at, transaction_id)
), numbered AS (
    SELECT *, sum((NOT is_retry)::INT) OVER (PARTITION BY sender_id, corridor ORDER BY place) AS chain FROM marked
), chains AS (
    SELECT corridor, coalesce(first(payout_method ORDER BY place), 'unknown') AS payout_method,
           last(CASE WHEN is_failed THEN 'lost' WHEN is_completed THEN 'recovered' ELSE 'open' END ORDER BY place)
               AS outcome,
           count(*) AS attempts, count(*) FILTER (is_failed) AS failed_attempts,
           first(usd ORDER BY place) AS first_usd, last(usd ORDER BY place) AS last_usd
    FROM numbered
    GROUP BY sender_id, corridor, chain
)
SELECT corridor, payout_method, outcome, count(*) AS chains, sum(attempts)::BIGINT AS attempts,
       sum(failed_attempts)::BIGINT AS failed_attempts, coalesce(sum(first_usd), 0) AS intended_usd,
       coalesce(sum(last_usd) FILTER (outcome = 'recovered'), 0) AS recovered_usd
FROM chains
WHERE failed_attempts > 0
GROUP BY ALL
