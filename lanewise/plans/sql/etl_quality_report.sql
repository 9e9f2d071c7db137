WITH read AS (
    SELECT count(*) AS rows_in,
           count(*) FILTER (NOT amount_is_valid) AS bad_amounts,
           count(*) - count(transaction_id) AS missing_ids,
           count(transaction_id) - count(DISTINCT transaction_id) AS duplicates_removed
    FROM ({{type_raw_events}})
), kept AS (
    SELECT count(*) AS rows_out,
           count(*) FILTER (NOT timestamps_consistent) AS out_of_order,
           count(*) - count(initiated_at) AS missing_initiated_at,
           count(*) FILTER (time_to_completion_hours < 0) AS negative_durations,
           count(*) FILTER (is_completed) AS completed,
           count(*) FILTER (is_failed) AS failed,
           count(*) FILTER (NOT is_completed AND NOT is_failed) AS other
    FROM ({{etl_fact_table}})
)
FROM read UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL
FROM kept UNPIVOT (value FOR metric IN (COLUMNS(*)))
