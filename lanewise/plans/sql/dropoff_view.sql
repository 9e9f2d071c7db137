-- Drop-off per corridor for each selection in the table selected.
SELECT filter_id, corridor, count(*) AS total_transactions, count(*) FILTER (is_dropped_off) AS dropped_off,
       round_even(round(100.0 * dropped_off / total_transactions * 10, 7), 0) / 10 AS dropoff_rate_pct,
       row_number() OVER (PARTITION BY filter_id ORDER BY dropoff_rate_pct DESC, corridor) AS position
FROM selected
GROUP BY filter_id, corridor
