-- The table log with its amounts and stage times parsed.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount_usd, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(amount_usd AS DOUBLE) END AS number,
           [CASE WHEN regexp_full_match(
                          cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
                      AND cell NOT LIKE '0000%'
                 THEN try_cast(regexp_replace(cell, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END
            FOR cell IN [initiated_at, authorized_at, in_transit_at, completed_at]] AS times
    FROM log
)
SELECT * EXCLUDE (number, times) REPLACE (
           CASE WHEN isfinite(number) THEN number END AS amount_usd,
           times[1] AS initiated_at, times[2] AS authorized_at,
           times[3] AS in_transit_at, times[4] AS completed_at)
FROM parsed
