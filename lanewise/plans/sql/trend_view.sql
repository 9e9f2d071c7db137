-- The 30-day trend per corridor for each selection in the table selected.
WITH corridors AS (
    SELECT filter_id, anchor_at, corridor, {{period_aggregates}}
    FROM (SELECT *, {{period_columns}} FROM selected)
    GROUP BY ALL
)
SELECT filter_id, anchor_at, corridor,
       round_even(round(mean_prior * 100, 7), 0) / 100 AS atv_prior_30d,
       round_even(round(mean_last * 100, 7), 0) / 100 AS atv_last_30d,
       round_even(round(100 * (mean_last - mean_prior) / mean_prior * 10, 7), 0) / 10 AS atv_change_pct,
       row_number() OVER (PARTITION BY filter_id ORDER BY atv_change_pct, corridor) AS position
FROM corridors
WHERE count_prior > 0 AND count_last > 0
