WITH selected AS ({{all_rows}})
SELECT * EXCLUDE (filter_id, position, anchor_at)
FROM ({{trend_view}})
ORDER BY position
