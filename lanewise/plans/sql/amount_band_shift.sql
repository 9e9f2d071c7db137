WITH bands AS (
    SELECT payout_method, least(floor(paid_usd / 50) * 50, 2500)::INT AS band_from_usd, {{period_aggregates}}
    FROM ({{period_rows}})
    WHERE paid_usd IS NOT NULL AND payout_method IS NOT NULL
    GROUP BY ALL
)
SELECT payout_method, band_from_usd, count_prior, count_last,
       count_prior / nullif(sum(count_prior) OVER (PARTITION BY payout_method), 0) AS share_prior,
       count_last / nullif(sum(count_last) OVER (PARTITION BY payout_method), 0) AS share_last
FROM bands
