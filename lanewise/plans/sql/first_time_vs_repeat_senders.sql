WITH segmented AS (
    SELECT *,
           CASE WHEN sender_id IS NULL THEN 'unidentified'
                WHEN row_number() OVER (PARTITION BY sender_id ORDER BY initiated_at, transaction_id) = 1
                    THEN 'first_time'
                ELSE 'repeat' END AS segment
    FROM ({{all_rows}})
    WHERE initiated_at IS NOT NULL
)
SELECT date_trunc('month', initiated_at)::DATE AS month, corridor, segment, count(*) AS transactions,
       count(*) FILTER (is_failed) AS failed, avg(paid_usd) AS atv_usd
FROM segmented
GROUP BY ALL
