-- Failures per lane for each selection in the table selected.
SELECT filter_id, corridor, payout_method, count(*) AS total, count(*) FILTER (is_failed) AS failed,
       round_even(round(100.0 * failed / total * 10, 7), 0) / 10 AS failure_rate_pct,
       row_number() OVER (
           PARTITION BY filter_id ORDER BY failure_rate_pct DESC, corridor, payout_method) AS position
FROM selected
WHERE payout_method IS NOT NULL
GROUP BY filter_id, corridor, payout_method
