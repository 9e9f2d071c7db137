WITH stages AS (
    SELECT corridor, payout_method, is_failed, unnest([1, 2, 3, 4]) AS place,
           CASE WHEN lifecycle_stage = 'completed' THEN 4
                WHEN lifecycle_stage = 'failed_in_transit' OR status = 'in_transit' THEN 3
                WHEN lifecycle_stage = 'failed_authorized' OR status = 'authorized' THEN 2
                ELSE 1 END AS furthest
    FROM processed_transactions
    WHERE payout_method IS NOT NULL
)
SELECT corridor, payout_method, ['initiated', 'authorized', 'in_transit', 'completed'][place] AS stage,
       count(*) FILTER (furthest >= place) AS reached,
       count(*) FILTER (furthest = place AND is_failed) AS failed_here,
       reached / nullif(lag(reached) OVER (PARTITION BY corridor, payout_method ORDER BY place), 0) AS conversion
FROM stages
GROUP BY corridor, payout_method, place
