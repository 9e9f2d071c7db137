SELECT facet, value, (row_number() OVER (PARTITION BY facet ORDER BY value))::INT AS position
FROM processed_transactions UNPIVOT (value FOR facet IN (corridor, payout_method, status))
GROUP BY facet, value
