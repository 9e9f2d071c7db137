SELECT filter_id, {{headline_aggregates}}
FROM dashboard_filters LEFT JOIN ({{passing_rows}}) USING (filter_id)
GROUP BY filter_id
