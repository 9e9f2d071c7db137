SELECT transaction_id, send_country, receive_country, currency_pair, payout_method, delivery_speed_label,
       amount_usd, status, initiated_at, authorized_at, in_transit_at, completed_at, sender_id, memo,
       event_seq, received_at, amount_is_valid, timestamps_consistent, corridor, is_completed, is_failed,
       is_dropped_off, time_to_completion_hours, lifecycle_stage, initiated_date
FROM ({{distinct_reports}})
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY status_rank DESC, initiated_at DESC NULLS FIRST, event_seq DESC) = 1
