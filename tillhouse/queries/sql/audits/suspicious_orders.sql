SELECT order_id, order_number, customer_id, store_id, order_date, status, total_amount
FROM silver_sales_orders
WHERE total_amount = 0 AND status <> 'Cancelled'
