SELECT corridor, payout_method,
       CASE WHEN lane_id IS NULL THEN 'unlisted' WHEN transaction_id IS NULL THEN 'unused'
            ELSE 'active' END AS coverage,
       promised_hours, count(transaction_id) AS transactions,
       count(*) FILTER (time_to_completion_hours >= 0) AS timed_count,
       CASE WHEN promised_hours IS NOT NULL
            THEN count(*) FILTER (time_to_completion_hours >= 0 AND time_to_completion_hours > promised_hours)
       END AS late_count,
       late_count / nullif(timed_count, 0) AS late_share
FROM processed_transactions FULL JOIN lane_catalog USING (corridor, payout_method)
WHERE payout_method IS NOT NULL
GROUP BY corridor, payout_method, coverage, promised_hours
