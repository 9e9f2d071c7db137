WITH sides AS (
    SELECT corridor, day, initiated_date < day AS is_before, count(*) AS size, avg(paid_usd) AS mean,
           count(*) * var_pop(paid_usd) AS squared_deviation
    FROM ({{paid_days}}) JOIN ({{all_rows}}) USING (corridor)
    WHERE paid_usd IS NOT NULL AND initiated_date IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT initiated_date) >= 7
)
SELECT corridor, day AS change_date, b.size AS count_before, a.size AS count_after,
       b.mean AS atv_before_usd, a.mean AS atv_after_usd
FROM sides b JOIN sides a USING (corridor, day)
WHERE b.is_before AND NOT a.is_before
QUALIFY row_number() OVER (PARTITION BY corridor ORDER BY b.squared_deviation + a.squared_deviation, day) = 1
