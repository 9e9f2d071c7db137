-- Every identified report of the table log, typed and with the derived fact columns.
WITH reports AS (FROM ({{typed_log}}) WHERE transaction_id IS NOT NULL)
FROM ({{enriched_reports}})
