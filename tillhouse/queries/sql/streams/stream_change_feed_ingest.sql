WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc, doc ->> 'op' AS op,
        doc -> 'after' AS image, image ->> 'total_amount' AS amount,
        try_strptime(image ->> 'order_date', '%Y-%m-%dT%H:%M:%S') AS order_date,
        [
            if(json_type(value) LIKE '%BIGINT', try_cast(value AS BIGINT), NULL)
            FOR value IN [doc -> 'lsn', image -> 'customer_id', image -> 'store_id']
        ] AS numbers
    FROM order_change_feed
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'tombstone'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN op = 'd' AND numbers[1] IS NOT NULL THEN 'ok'
        WHEN op IN ('c', 'u') AND list_count(numbers) = 3 AND order_date IS NOT NULL
            AND json_type(image, 'status') = 'VARCHAR'
            AND (amount IS NULL OR json_type(image, 'total_amount') = 'VARCHAR'
                AND regexp_full_match(amount, '-?\d{1,10}(\.\d{1,2})?')) THEN 'ok'
        ELSE 'invalid' END AS verdict,
        verdict = 'ok' AND op <> 'd' AS has_order
    FROM parsed
)
SELECT message_id, order_id, verdict, if(verdict = 'ok', op, NULL) AS op,
    if(verdict = 'ok', numbers[1], NULL) AS lsn, if(has_order, numbers[2], NULL) AS customer_id,
    if(has_order, numbers[3], NULL) AS store_id, if(has_order, order_date, NULL) AS order_date,
    if(has_order, image ->> 'status', NULL) AS status,
    if(has_order, amount, NULL)::DECIMAL(12, 2) AS total_amount
FROM judged
