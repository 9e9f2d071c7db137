SELECT event_seq, column_name,
       CASE WHEN is_missing AND column_name IN ('transaction_id', 'amount_usd', 'initiated_at') THEN 'missing'
            WHEN column_name <> 'transaction_id' AND typed_value = 'unknown' THEN 'missing'
            WHEN NOT is_missing AND typed_value IS NULL THEN 'malformed'
            WHEN column_name = 'amount_usd' AND try_cast(typed_value AS DOUBLE) NOT BETWEEN 0.01 AND 1000000
                THEN 'out_of_range'
            WHEN column_name = 'status'
                 AND typed_value NOT IN ('initiated', 'authorized', 'in_transit', 'failed', 'completed')
                THEN 'unexpected' END AS defect,
       raw_value
FROM ({{raw_and_typed_cells}})
WHERE defect IS NOT NULL
