WITH selected AS ({{all_rows}})
SELECT * EXCLUDE (filter_id, position)
FROM ({{dropoff_view}})
ORDER BY position
