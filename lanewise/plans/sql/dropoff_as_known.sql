WITH cutoffs AS (
    SELECT transaction_id, initiated_date, is_completed, unnest([0, 1, 3, 7]) AS days_after
    FROM ({{etl_fact_table}})
    WHERE initiated_at IS NOT NULL
), heard AS (
    SELECT c.*,
           bool_or(received_at < c.initiated_date + days_after + 1) AS was_known,
           bool_or(received_at < c.initiated_date + days_after + 1 AND status = 'completed') AS was_completed
    FROM cutoffs c JOIN ({{distinct_reports}}) USING (transaction_id)
    GROUP BY ALL
)
SELECT initiated_date, days_after, count(*) AS transactions, count(*) FILTER (was_known) AS known,
       count(*) FILTER (was_known AND NOT was_completed) AS dropped_then,
       count(*) FILTER (NOT is_completed) AS dropped_finally
FROM heard
GROUP BY ALL
