WITH stages AS (
    SELECT transaction_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['initiated', 'authorized', 'in_transit', 'completed']) AS stage,
           unnest([initiated_at, authorized_at, in_transit_at, completed_at]) AS reached_at
    FROM ({{etl_fact_table}})
)
SELECT transaction_id, stage, lag(stage) OVER w AS previous_stage,
       (epoch_us(lag(reached_at) OVER w) - epoch_us(reached_at)) / 3.6e9 AS hours_early,
       place = lag(place) OVER w + 1 AS neighbours
FROM stages
WHERE reached_at IS NOT NULL
WINDOW w AS (PARTITION BY transaction_id ORDER BY place)
QUALIFY hours_early > 0
