WITH sold AS (
    SELECT order_date::DATE AS calendar_date, coalesce(store_type, 'Unknown') AS store_type,
        order_id, quantity, line_amount
    FROM booked_facts
    LEFT JOIN gold_dim_store USING (store_id)
    WHERE order_year BETWEEN 2020 AND 2030
)
SELECT calendar_date, store_type, day_name, is_weekend, is_holiday,
    count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_amount), 0) AS revenue
FROM (SELECT * FROM gold_dim_date, (SELECT DISTINCT store_type FROM sold))
LEFT JOIN sold USING (calendar_date, store_type)
WHERE calendar_date
    BETWEEN (SELECT min(calendar_date) FROM sold) AND (SELECT max(calendar_date) FROM sold)
GROUP BY ALL
