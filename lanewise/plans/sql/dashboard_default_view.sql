WITH facts AS ({{all_rows}}), bounds AS ({{facet_bounds}})
SELECT 'all' AS scope, {{headline_aggregates}} FROM facts
UNION ALL
SELECT 'default', {{headline_aggregates}}
FROM facts
WHERE (payout_method IS NOT NULL OR (SELECT count(payout_method) FROM facts) = 0)
  AND (status IS NOT NULL OR (SELECT count(status) FROM facts) = 0)
  AND (amount_usd IS NULL
       OR amount_usd BETWEEN (SELECT min_amount_usd FROM bounds) AND (SELECT max_amount_usd FROM bounds))
