SELECT customer_id, (DATE '2025-07-01' - max(order_date)::DATE)::INT AS recency_days,
    count(*) AS frequency, sum(total_amount)::DECIMAL(28, 2) AS monetary,
    min(order_date) AS first_order_date
FROM silver_sales_orders
WHERE status IN ('Delivered', 'Shipped')
GROUP BY customer_id
