WITH selected AS ({{all_rows}})
SELECT * EXCLUDE (filter_id, position)
FROM ({{transfer_size_view}})
ORDER BY position
