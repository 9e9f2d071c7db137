WITH reports AS (
    SELECT transaction_id, send_country, receive_country, status,
           initiated_at, authorized_at, in_transit_at, completed_at,
           coalesce(amount_usd BETWEEN 0.01 AND 1000000, false) AS amount_is_valid
    FROM processed_transactions
), compared AS (
    SELECT transaction_id,
           s.amount_is_valid IS DISTINCT FROM d.amount_is_valid AS amount_is_valid,
           s.timestamps_consistent IS DISTINCT FROM d.timestamps_consistent AS timestamps_consistent,
           s.corridor IS DISTINCT FROM d.corridor AS corridor,
           s.is_completed IS DISTINCT FROM d.is_completed AS is_completed,
           s.is_failed IS DISTINCT FROM d.is_failed AS is_failed,
           s.is_dropped_off IS DISTINCT FROM d.is_dropped_off AS is_dropped_off,
           coalesce(abs(s.time_to_completion_hours - d.time_to_completion_hours) > 1e-6,
                    s.time_to_completion_hours IS DISTINCT FROM d.time_to_completion_hours) AS time_to_completion_hours,
           s.lifecycle_stage IS DISTINCT FROM d.lifecycle_stage AS lifecycle_stage,
           s.initiated_date IS DISTINCT FROM d.initiated_date AS initiated_date
    FROM processed_transactions s JOIN ({{enriched_reports}}) d USING (transaction_id)
), listed AS (
    SELECT count(*) AS row_count, list(if(COLUMNS(* EXCLUDE (transaction_id)), transaction_id, NULL)) FROM compared
)
SELECT column_name, row_count, coalesce(list_count(ids), 0) AS disagreeing, list_min(ids) AS example_id
FROM listed UNPIVOT INCLUDE NULLS (ids FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
