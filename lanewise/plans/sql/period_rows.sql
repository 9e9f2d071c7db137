-- The stored facts that lie in one of the two 30-day periods.
FROM (SELECT *, {{period_columns}} FROM ({{all_rows}}))
WHERE period IS NOT NULL
