-- A selection's anchor and each row's 30-day period, as select-list items.
max(initiated_at) FILTER (paid_usd IS NOT NULL) OVER (PARTITION BY filter_id) AS anchor_at,
CASE WHEN initiated_at >= anchor_at - INTERVAL 30 DAY THEN 'last'
     WHEN initiated_at >= anchor_at - INTERVAL 60 DAY THEN 'prior' END AS period
