SELECT order_id, order_number, customer_id, store_id, order_date, status, shipping_cost,
    discount_pct, total_amount, payment_method, is_suspicious, order_year, order_month,
    last_modified
FROM silver_sales_orders
