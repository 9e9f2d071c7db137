WITH paid AS (
    FROM ({{period_rows}}) WHERE paid_usd IS NOT NULL
), overall AS (
    SELECT {{period_aggregates}} FROM paid
), lanes AS (
    SELECT corridor, coalesce(payout_method, 'unknown') AS payout_method, {{period_aggregates}}
    FROM paid
    GROUP BY ALL
), shares AS (
    SELECT *, count_prior / sum(count_prior) OVER () AS share_prior, count_last / sum(count_last) OVER () AS share_last
    FROM lanes
)
SELECT corridor, payout_method, share_prior, share_last,
       share_last * coalesce(mean_last - mean_prior, 0) AS within_effect_usd,
       (share_last - share_prior)
           * (coalesce(mean_prior, mean_last) - (SELECT mean_prior FROM overall)) AS mix_effect_usd
FROM shares
WHERE (SELECT least(count_prior, count_last) FROM overall) > 0
