WITH steps AS (
    SELECT corridor, payout_method, unnest(['authorization', 'dispatch', 'payout']) AS step,
           (epoch_us(unnest([authorized_at, in_transit_at, completed_at]))
            - epoch_us(unnest([initiated_at, authorized_at, in_transit_at]))) / 3.6e9 AS duration
    FROM processed_transactions
    WHERE timestamps_consistent AND payout_method IS NOT NULL
)
SELECT corridor, payout_method, step, count(*) AS transfers, avg(duration) AS mean_hours,
       list_sort(list(duration))[(count(*) + 1) // 2] AS median_hours
FROM steps
WHERE duration >= 0
GROUP BY ALL
