-- The table reports with the derived fact columns.
SELECT *,
       coalesce(initiated_at <= authorized_at, true) AND coalesce(authorized_at <= in_transit_at, true)
           AND coalesce(in_transit_at <= completed_at, true) AS timestamps_consistent,
       send_country || ' -> ' || receive_country AS corridor,
       status = 'completed' AS is_completed,
       status = 'failed' AS is_failed,
       status <> 'completed' AS is_dropped_off,
       CASE WHEN is_completed AND timestamps_consistent
            THEN (epoch_us(completed_at) - epoch_us(initiated_at)) / 3.6e9 END AS time_to_completion_hours,
       CASE WHEN is_completed OR completed_at IS NOT NULL THEN 'completed'
            WHEN is_failed AND in_transit_at IS NOT NULL THEN 'failed_in_transit'
            WHEN is_failed AND authorized_at IS NOT NULL THEN 'failed_authorized'
            WHEN is_failed THEN 'failed_initiated'
            ELSE 'unknown' END AS lifecycle_stage,
       initiated_at::DATE AS initiated_date
FROM reports
