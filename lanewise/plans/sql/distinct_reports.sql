-- The distinct identified reports of raw_events, enriched and with their status rank.
WITH log AS (SELECT DISTINCT * FROM raw_events)
SELECT *, {{status_rank}} AS status_rank
FROM ({{enriched_log}})
