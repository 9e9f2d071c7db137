SELECT day, corridor, count(*) AS transfers, sum(paid_usd) AS in_flight_usd
FROM (SELECT DISTINCT initiated_date AS day FROM processed_transactions)
JOIN ({{all_rows}}) ON initiated_at < day + 1 AND completed_at >= day + 1
WHERE paid_usd IS NOT NULL AND timestamps_consistent
GROUP BY ALL
