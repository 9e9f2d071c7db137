WITH selected AS ({{all_rows}})
SELECT * EXCLUDE (filter_id)
FROM ({{report_figures}})
WHERE section <> 'summary' AND (section <> 'failure' OR position <= 10)
