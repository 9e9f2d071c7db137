-- ATV per payout method for each selection in the table selected.
SELECT filter_id, payout_method, count(*) AS completed_count,
       round_even(round(avg(paid_usd) * 100, 7), 0) / 100 AS atv_usd,
       row_number() OVER (PARTITION BY filter_id ORDER BY atv_usd, payout_method) AS position
FROM selected
WHERE paid_usd IS NOT NULL AND payout_method IS NOT NULL
GROUP BY filter_id, payout_method
