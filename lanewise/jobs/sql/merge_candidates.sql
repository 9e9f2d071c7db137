-- The stored rows, which have no event_seq, and all identified updates, with their status rank.
WITH log AS (FROM status_updates)
SELECT *, {{status_rank}} AS status_rank
FROM (FROM processed_transactions UNION ALL BY NAME FROM ({{enriched_log}}))
