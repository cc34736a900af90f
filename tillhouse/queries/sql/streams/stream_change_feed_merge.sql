WITH deciding AS (
    SELECT *
    FROM stream_change_feed_ingest
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC, message_id DESC) = 1
)
SELECT order_id, customer_id, store_id, order_date, title_case(status) AS status, total_amount, lsn
FROM deciding
WHERE op <> 'd'
UNION ALL
SELECT order_id, customer_id, store_id, order_date, status, total_amount, NULL
FROM silver_sales_orders ANTI JOIN deciding USING (order_id)
