SELECT corridor, payout_method, count(*) AS transactions, count(*) FILTER (is_failed) AS failed,
       count(*) FILTER (is_dropped_off) AS dropped_off,
       count(amount_usd) FILTER (is_completed AND amount_is_valid) AS paid_count,
       avg(amount_usd) FILTER (is_completed AND amount_is_valid) AS atv_usd
FROM ({{merge_status_updates}})
WHERE payout_method IS NOT NULL
GROUP BY ALL
