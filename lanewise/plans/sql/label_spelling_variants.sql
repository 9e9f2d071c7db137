WITH spellings AS (
    SELECT column_name, label, count(*) AS transactions,
           lower(regexp_replace(label, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS meaning
    FROM processed_transactions UNPIVOT (label FOR column_name IN (
        send_country, receive_country, currency_pair, payout_method, delivery_speed_label, status))
    GROUP BY column_name, label
)
SELECT column_name, label, transactions,
       first(label) OVER w AS usual_label, first(transactions) OVER w AS usual_transactions
FROM spellings
WHERE meaning <> ''
WINDOW w AS (PARTITION BY column_name, meaning ORDER BY transactions DESC, length(label), label)
QUALIFY usual_label <> label
