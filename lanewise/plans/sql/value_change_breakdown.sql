SELECT corridor, count_prior, count_last,
       coalesce(mean_prior * count_prior, 0) AS value_prior_usd,
       coalesce(mean_last * count_last, 0) AS value_last_usd,
       coalesce(mean_last - mean_prior, 0) * count_last AS size_effect_usd,
       (count_last - count_prior) * coalesce(mean_prior, mean_last) AS count_effect_usd
FROM (SELECT corridor, {{period_aggregates}} FROM ({{period_rows}}) WHERE paid_usd IS NOT NULL GROUP BY ALL)
