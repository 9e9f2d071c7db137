WITH senders AS (
    SELECT corridor, sender_id, {{period_aggregates}}
    FROM ({{period_rows}})
    WHERE paid_usd IS NOT NULL AND sender_id IS NOT NULL
    GROUP BY ALL
)
SELECT corridor,
       CASE WHEN count_prior > 0 AND count_last > 0 THEN 'retained'
            WHEN count_prior > 0 THEN 'lapsed' ELSE 'new' END AS cohort,
       count(*) AS senders,
       coalesce(sum(mean_prior * count_prior), 0) AS value_prior_usd,
       coalesce(sum(mean_last * count_last), 0) AS value_last_usd,
       count(*) FILTER (mean_prior - mean_last > 0.001) AS sending_less
FROM senders
GROUP BY ALL
