WITH looked_back AS (
    SELECT corridor, day, paid_usd, if(day - initiated_date < 30, 'last', 'prior') AS period
    FROM ({{paid_days}}) JOIN ({{all_rows}}) USING (corridor)
    WHERE day - initiated_date BETWEEN 0 AND 59
)
SELECT corridor, day AS initiated_date, count_last, count_prior, mean_last AS atv_last_30d,
       mean_prior AS atv_prior_30d, 100 * (mean_last - mean_prior) / mean_prior AS atv_change_pct
FROM (SELECT corridor, day, {{period_aggregates}} FROM looked_back GROUP BY ALL)
