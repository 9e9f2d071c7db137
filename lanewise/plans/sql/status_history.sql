WITH openers AS (
    FROM ({{distinct_reports}})
    QUALIFY status_rank > coalesce(max(status_rank) OVER (
        PARTITION BY transaction_id ORDER BY received_at, event_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)
)
SELECT transaction_id, (row_number() OVER w)::INT AS version, status, event_seq,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM openers
WINDOW w AS (PARTITION BY transaction_id ORDER BY received_at, event_seq)
