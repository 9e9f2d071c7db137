SELECT DISTINCT * FROM ({{type_raw_events}}) WHERE transaction_id IS NOT NULL
