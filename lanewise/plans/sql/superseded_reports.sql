SELECT event_seq, transaction_id, status,
       first(event_seq) OVER w AS winner_seq, first(status) OVER w AS winner_status,
       CASE WHEN first(status_rank) OVER w > status_rank THEN 'status'
            WHEN first(initiated_at) OVER w IS DISTINCT FROM initiated_at THEN 'initiated_at'
            ELSE 'arrival' END AS reason
FROM ({{distinct_reports}})
WINDOW w AS (
    PARTITION BY transaction_id ORDER BY status_rank DESC, initiated_at DESC NULLS FIRST, event_seq DESC)
QUALIFY winner_seq <> event_seq
