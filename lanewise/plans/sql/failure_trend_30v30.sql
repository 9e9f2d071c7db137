WITH lanes AS (
    SELECT corridor, payout_method,
           count(*) FILTER (period = 'prior') AS total_prior,
           count(*) FILTER (period = 'prior' AND is_failed) AS failed_prior,
           count(*) FILTER (period = 'last') AS total_last,
           count(*) FILTER (period = 'last' AND is_failed) AS failed_last,
           avg(is_failed::INT) AS pooled
    FROM ({{period_rows}})
    WHERE payout_method IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (pooled), 100 * (failed_last / total_last - failed_prior / total_prior) AS change_points,
       change_points / 100
           / nullif(sqrt(pooled * (1 - pooled) * (1 / total_prior + 1 / total_last)), 0) AS z_score
FROM lanes
WHERE total_prior > 0 AND total_last > 0
