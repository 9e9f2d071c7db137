WITH selected AS ({{all_rows}})
SELECT * EXCLUDE (filter_id, position)
FROM ({{risk_view}})
ORDER BY position
