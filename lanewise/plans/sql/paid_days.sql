-- The dates on which each corridor has a paid row.
SELECT DISTINCT corridor, initiated_date AS day
FROM ({{all_rows}})
WHERE paid_usd IS NOT NULL AND initiated_date IS NOT NULL
