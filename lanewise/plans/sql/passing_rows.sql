-- The stored facts once for each saved filter that they pass.
SELECT t.* REPLACE (f.filter_id AS filter_id)
FROM ({{all_rows}}) t JOIN dashboard_filters f
  ON (coalesce(len(corridors), 0) = 0 OR list_contains(corridors, corridor))
 AND (coalesce(len(payout_methods), 0) = 0 OR list_contains(payout_methods, payout_method))
 AND (coalesce(len(statuses), 0) = 0 OR list_contains(statuses, status))
 AND (start_date IS NULL OR end_date IS NULL OR coalesce(initiated_at::DATE BETWEEN start_date AND end_date, true))
 AND coalesce(amount_usd >= min_amount, true) AND coalesce(amount_usd <= max_amount, true)
