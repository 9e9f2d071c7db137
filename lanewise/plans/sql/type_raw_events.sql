WITH log AS (FROM raw_events)
FROM ({{typed_log}})
