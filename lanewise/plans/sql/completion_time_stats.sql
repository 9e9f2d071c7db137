WITH lanes AS (
    SELECT corridor, payout_method,
           count(*) FILTER (time_to_completion_hours < 0) AS negative_count,
           count(*) FILTER (time_to_completion_hours >= 0) AS timed_count,
           list_sort(list(time_to_completion_hours) FILTER (time_to_completion_hours >= 0)) AS sorted
    FROM processed_transactions
    WHERE time_to_completion_hours IS NOT NULL AND payout_method IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), list_avg(sorted) AS mean_hours,
       sorted[(50 * timed_count + 99) // 100] AS median_hours,
       sorted[(90 * timed_count + 99) // 100] AS p90_hours,
       sorted[(99 * timed_count + 99) // 100] AS p99_hours,
       sorted[timed_count] AS max_hours
FROM lanes
