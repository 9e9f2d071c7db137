WITH reports AS (
    SELECT received_at::DATE AS received_date, status,
           (epoch_us(received_at)
            - epoch_us(greatest(initiated_at, authorized_at, in_transit_at, completed_at))) / 3.6e9 AS delay,
           max(status_rank) OVER (PARTITION BY transaction_id ORDER BY event_seq) > status_rank AS is_overtaken
    FROM ({{distinct_reports}})
)
SELECT received_date, status, count(*) AS reports, count(*) - count(delay) AS untimed,
       count(*) FILTER (delay > 1) AS over_1h, count(*) FILTER (delay > 24) AS over_24h,
       count(*) FILTER (is_overtaken) AS overtaken
FROM reports
GROUP BY ALL
