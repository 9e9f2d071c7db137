SELECT * EXCLUDE (event_seq, received_at, status_rank),
       CASE WHEN event_seq IS NULL THEN 'kept'
            WHEN bool_or(event_seq IS NULL) OVER (PARTITION BY transaction_id) THEN 'updated'
            ELSE 'inserted' END AS change
FROM ({{merge_candidates}})
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY status_rank DESC, initiated_at DESC NULLS FIRST, event_seq DESC NULLS LAST) = 1
