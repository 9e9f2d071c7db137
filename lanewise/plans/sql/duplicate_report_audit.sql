SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (send_country, receive_country, currency_pair, payout_method, delivery_speed_label,
                       amount_usd, status, initiated_at, authorized_at, in_transit_at, completed_at)) AS versions,
       row_count - count(DISTINCT event_seq) AS redelivered,
       count(DISTINCT event_seq) - versions AS copies,
       count(DISTINCT status) AS statuses,
       min(amount_usd) FILTER (amount_is_valid) AS min_amount_usd,
       max(amount_usd) FILTER (amount_is_valid) AS max_amount_usd,
       count(DISTINCT (send_country, receive_country, payout_method)) > 1 AS lane_conflict
FROM ({{type_raw_events}})
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
