-- Each required cell of each distinct row of raw_events, as given and as typed.
WITH given AS (
    FROM (SELECT DISTINCT * EXCLUDE (received_at, sender_id, memo) FROM raw_events)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (event_seq))))
), typed AS (
    FROM (SELECT DISTINCT event_seq,
                 COLUMNS(* EXCLUDE (event_seq, received_at, sender_id, memo, amount_is_valid))::VARCHAR
          FROM (SELECT * REPLACE (if(amount_usd = 0, 0, amount_usd) AS amount_usd) FROM ({{type_raw_events}})))
    UNPIVOT INCLUDE NULLS (typed_value FOR column_name IN (COLUMNS(* EXCLUDE (event_seq))))
)
SELECT *, coalesce(raw_value, '') IN {{missing_tokens}} AS is_missing
FROM given JOIN typed USING (event_seq, column_name)
