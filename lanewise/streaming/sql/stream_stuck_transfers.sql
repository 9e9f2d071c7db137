SELECT transaction_id, min(received_at) AS first_received_at,
       first_received_at + INTERVAL 72 HOUR AS deadline_at,
       min(received_at) FILTER (status IN ('completed', 'failed')) AS resolved_at
FROM ({{distinct_reports}})
GROUP BY transaction_id
HAVING deadline_at < (SELECT max(received_at) FROM raw_events) AND coalesce(resolved_at > deadline_at, true)
