SELECT initiated_date, corridor, payout_method, count(*) AS transactions,
       count(*) FILTER (is_completed) AS completed, count(*) FILTER (is_failed) AS failed,
       count(amount_usd) FILTER (is_completed AND amount_is_valid) AS paid_count,
       coalesce(sum(amount_usd) FILTER (is_completed AND amount_is_valid), 0) AS paid_usd
FROM ({{merge_status_updates}})
WHERE initiated_date IS NOT NULL AND payout_method IS NOT NULL
GROUP BY ALL
