SELECT corridor, unnest(['Prior 30 days', 'Last 30 days']) AS period,
       unnest([atv_prior_30d, atv_last_30d]) AS atv_usd
FROM ({{atv_trend_30v30}})
