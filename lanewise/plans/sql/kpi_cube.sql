WITH labelled AS (
    SELECT * REPLACE (coalesce(payout_method, 'unknown') AS payout_method, coalesce(status, 'unknown') AS status)
    FROM ({{all_rows}})
)
SELECT corridor, payout_method, status, count(*) AS transactions, count(*) FILTER (is_completed) AS completed,
       count(*) FILTER (is_failed) AS failed, count(*) FILTER (is_dropped_off) AS dropped_off,
       count(paid_usd) AS paid_count, avg(paid_usd) AS atv_usd
FROM labelled
GROUP BY CUBE (corridor, payout_method, status)
HAVING count(*) > 0
