-- The table log with every required cell typed.
WITH trimmed AS (
    SELECT *,
           [CASE WHEN cell NOT IN {{missing_tokens}}
                 THEN regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') END
            FOR cell IN [send_country, receive_country, currency_pair,
                         payout_method, delivery_speed_label, status]] AS texts
    FROM ({{parsed_log}})
), labelled AS (
    SELECT *, [if(text NOT IN ('', 'nan', 'NaN', 'None'), text, 'unknown') FOR text IN texts] AS labels
    FROM trimmed
)
SELECT * EXCLUDE (texts, labels) REPLACE (
           CASE WHEN transaction_id NOT IN {{missing_tokens}} THEN transaction_id END AS transaction_id,
           labels[1] AS send_country, labels[2] AS receive_country, labels[3] AS currency_pair,
           labels[4] AS payout_method, labels[5] AS delivery_speed_label, lower(labels[6]) AS status),
       coalesce(amount_usd BETWEEN 0.01 AND 1000000, false) AS amount_is_valid
FROM labelled
