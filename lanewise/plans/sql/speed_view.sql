-- Failures and ATV per delivery speed for each selection in the table selected.
SELECT filter_id, delivery_speed_label,
       round_even(round(100.0 * count(*) FILTER (is_failed) / count(*) * 10, 7), 0) / 10 AS failure_rate_pct,
       round_even(round(avg(paid_usd) * 100, 7), 0) / 100 AS atv_usd, count(*) AS count,
       row_number() OVER (
           PARTITION BY filter_id ORDER BY failure_rate_pct DESC, delivery_speed_label) AS position
FROM selected
WHERE delivery_speed_label IS NOT NULL
GROUP BY filter_id, delivery_speed_label
