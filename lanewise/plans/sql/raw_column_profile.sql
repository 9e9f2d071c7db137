WITH required AS (
    SELECT unnest(['transaction_id', 'send_country', 'receive_country', 'currency_pair', 'payout_method',
                   'delivery_speed_label', 'amount_usd', 'status',
                   'initiated_at', 'authorized_at', 'in_transit_at', 'completed_at']) AS column_name
)
SELECT column_name,
       count(event_seq) AS row_count,
       count(*) FILTER (is_missing) AS missing,
       count(*) FILTER (NOT is_missing AND typed_value IS NULL) AS malformed,
       count(DISTINCT typed_value) AS distinct_values,
       coalesce(max(length(raw_value)), 0)::INT AS max_length
FROM ({{raw_and_typed_cells}}) JOIN raw_events USING (event_seq) RIGHT JOIN required USING (column_name)
GROUP BY column_name
