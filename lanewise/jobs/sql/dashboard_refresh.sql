WITH selected AS ({{passing_rows}})
FROM ({{report_figures}})
