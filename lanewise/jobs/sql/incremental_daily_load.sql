WITH candidates AS (
    SELECT transaction_id, received_at::DATE AS load_date, status_rank,
           coalesce(initiated_at, 'infinity') AS started
    FROM ({{merge_candidates}})
), offers AS (
    SELECT load_date, transaction_id,
           NOT EXISTS (FROM candidates held
                       WHERE held.transaction_id = offer.transaction_id
                         AND coalesce(held.load_date < offer.load_date, true)) AS is_new,
           EXISTS (FROM candidates held
                   WHERE held.transaction_id = offer.transaction_id
                     AND coalesce(held.load_date < offer.load_date, true)
                     AND (held.status_rank, held.started) > (offer.status_rank, offer.started)) AS is_beaten
    FROM candidates offer
    WHERE load_date IS NOT NULL
), outcomes AS (
    SELECT load_date, transaction_id, bool_and(is_new) AS is_new, bool_and(is_beaten) AS is_stale
    FROM offers
    GROUP BY ALL
), days AS (
    SELECT received_at::DATE AS load_date, count(*) AS rows_read,
           count(*) FILTER (coalesce(transaction_id, '') IN {{missing_tokens}}) AS rows_without_id
    FROM status_updates
    GROUP BY ALL
)
SELECT load_date, rows_read, rows_without_id, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND NOT is_stale) AS updated, count(*) FILTER (is_stale) AS stale,
       ((SELECT count(*) FROM processed_transactions)
        + sum(count(*) FILTER (is_new)) OVER (ORDER BY load_date))::BIGINT AS table_rows
FROM days LEFT JOIN outcomes USING (load_date)
GROUP BY load_date, rows_read, rows_without_id
