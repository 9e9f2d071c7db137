WITH pairs AS (
    SELECT corridor, CASE WHEN is_failed THEN 'failed' WHEN is_completed THEN 'completed' END AS outcome,
           lead(initiated_at) OVER w <= initiated_at + INTERVAL 7 DAY AS came_back,
           lead(payout_method) OVER w <> payout_method AS switched,
           CASE WHEN came_back AND amount_is_valid AND lead(amount_is_valid) OVER w
                THEN lead(amount_usd) OVER w - amount_usd END AS change
    FROM processed_transactions
    WHERE sender_id IS NOT NULL AND initiated_at IS NOT NULL
    WINDOW w AS (PARTITION BY sender_id ORDER BY initiated_at, transaction_id)
)
SELECT corridor, outcome, count(*) AS transfers, count(*) FILTER (came_back) AS returned,
       count(*) FILTER (came_back AND switched) AS switched_method, count(change) AS compared,
       count(*) FILTER (change < 0) AS sent_less, avg(change) AS mean_change_usd
FROM pairs
WHERE outcome IS NOT NULL
GROUP BY ALL
