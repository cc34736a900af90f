SELECT order_id, order_number, customer_id, store_id, order_date, shipped_date, status,
    total_amount, payment_method, is_suspicious, order_year, order_month, last_modified,
    CASE WHEN min(landed_at) OVER (PARTITION BY order_id) > TIMESTAMP '2025-06-01' THEN 'inserted'
        WHEN landed_at > TIMESTAMP '2025-06-01' THEN 'updated'
        ELSE 'kept' END AS merge_action
FROM cleaned_order_rows
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_modified DESC, landed_at DESC) = 1
