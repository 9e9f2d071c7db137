WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start, *
    FROM ({{distinct_reports}})
    WHERE status IN ('completed', 'failed')
)
SELECT window_start, corridor, count(DISTINCT transaction_id) AS finished,
       count(DISTINCT transaction_id) FILTER (is_failed) AS failed,
       finished >= 10 AND 10 * failed >= 4 * finished AS is_alert
FROM windowed
GROUP BY window_start, corridor
