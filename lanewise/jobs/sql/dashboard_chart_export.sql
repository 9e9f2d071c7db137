WITH selected AS ({{passing_rows}}), lanes AS ({{failure_view}})
SELECT filter_id, 'trend' AS chart, corridor, unnest(['Prior 30 days', 'Last 30 days']) AS series,
       unnest([atv_prior_30d, atv_last_30d]) AS value
FROM ({{trend_view}})
UNION ALL
SELECT filter_id, 'heatmap', corridor, payout_method, failure_rate_pct
FROM (SELECT DISTINCT filter_id, corridor FROM lanes)
JOIN (SELECT DISTINCT filter_id, payout_method FROM lanes) USING (filter_id)
LEFT JOIN lanes USING (filter_id, corridor, payout_method)
