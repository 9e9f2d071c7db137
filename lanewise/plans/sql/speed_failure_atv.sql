WITH selected AS ({{all_rows}})
SELECT * EXCLUDE (filter_id, position)
FROM ({{speed_view}})
ORDER BY position
