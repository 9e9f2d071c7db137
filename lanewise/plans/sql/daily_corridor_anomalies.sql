WITH daily AS (
    SELECT corridor, initiated_date, avg(is_failed::INT) AS failure_rate, avg(paid_usd) AS atv
    FROM ({{all_rows}})
    WHERE initiated_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (count(*) OVER w)::INT AS baseline_days, avg(value) OVER w AS baseline_mean,
       CASE WHEN baseline_days >= 7 AND max(value) OVER w - min(value) OVER w > 1e-10
            THEN (value - baseline_mean) / stddev_samp(value) OVER w END AS z_score,
       coalesce(if(metric = 'atv', z_score < -3, z_score > 3), false) AS is_anomaly
FROM daily UNPIVOT (value FOR metric IN (failure_rate, atv))
WINDOW w AS (PARTITION BY corridor, metric ORDER BY initiated_date
             RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
