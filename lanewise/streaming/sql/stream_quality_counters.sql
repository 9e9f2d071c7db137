SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS rows_in,
       count(*) - count(transaction_id) AS missing_ids, count(*) FILTER (NOT amount_is_valid) AS bad_amounts,
       count(*) - count(initiated_at) AS missing_initiated_at,
       count(*) FILTER ('unknown' IN (send_country, receive_country, currency_pair,
                                      payout_method, delivery_speed_label, status)) AS unknown_labels,
       count(*) FILTER (authorized_at < initiated_at OR in_transit_at < authorized_at
                        OR completed_at < in_transit_at) AS out_of_order
FROM ({{type_raw_events}})
GROUP BY ALL
