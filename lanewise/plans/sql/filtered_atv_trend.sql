WITH selected AS ({{passing_rows}})
SELECT * EXCLUDE (position) FROM ({{trend_view}})
