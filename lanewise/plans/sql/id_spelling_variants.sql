WITH spellings AS (
    SELECT transaction_id, count(*) AS reports, bool_or(is_completed) AS is_completed,
           lower(regexp_replace(transaction_id, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS meaning
    FROM ({{distinct_reports}})
    GROUP BY transaction_id
)
SELECT transaction_id, reports, first(transaction_id) OVER w AS usual_id, first(reports) OVER w AS usual_reports,
       is_completed <> first(is_completed) OVER w AS false_dropoff
FROM spellings
WHERE meaning <> ''
WINDOW w AS (PARTITION BY meaning ORDER BY reports DESC, length(transaction_id), transaction_id)
QUALIFY usual_id <> transaction_id
