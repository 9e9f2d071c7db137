WITH lanes AS (
    SELECT corridor, payout_method, count(*) AS total, avg(is_failed::INT) AS failure_rate
    FROM processed_transactions
    GROUP BY ALL
)
SELECT lane.*, coalesce(bank.total, 0) AS bank_total, bank.failure_rate AS bank_failure_rate,
       lane.failure_rate / nullif(bank.failure_rate, 0) AS times_bank,
       lane.total * (lane.failure_rate - bank.failure_rate) AS excess_failures
FROM lanes lane LEFT JOIN lanes bank ON bank.corridor = lane.corridor AND bank.payout_method = 'bank_transfer'
WHERE lane.payout_method <> 'bank_transfer'
