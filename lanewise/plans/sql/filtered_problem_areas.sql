WITH selected AS ({{passing_rows}})
SELECT filter_id, position::INT AS position, * EXCLUDE (filter_id, position)
FROM ({{risk_view}})
WHERE position <= 3
