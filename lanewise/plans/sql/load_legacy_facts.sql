WITH log AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN {{missing_tokens}} THEN COLUMNS(*) END FROM legacy_transactions
)
SELECT * REPLACE (
           coalesce(lower(is_completed) = 'true', false) AS is_completed,
           coalesce(lower(is_failed) = 'true', false) AS is_failed,
           coalesce(lower(is_dropped_off) = 'true', false) AS is_dropped_off,
           CASE WHEN regexp_full_match(initiated_date, '\d{4}-\d\d-\d\d') AND initiated_date NOT LIKE '0000%'
                THEN try_cast(initiated_date AS DATE) END AS initiated_date),
       amount_usd IS NOT NULL AS amount_is_valid
FROM ({{parsed_log}})
