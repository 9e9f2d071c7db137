WITH selected AS ({{all_rows}})
SELECT * EXCLUDE (filter_id, position)
FROM ({{risk_view}})
WHERE position <= 3
ORDER BY position
