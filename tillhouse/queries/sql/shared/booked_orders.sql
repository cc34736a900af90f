SELECT *, strftime(order_date, '%Y-%m') AS year_month
FROM silver_sales_orders
WHERE status IN ('Delivered', 'Shipped', 'Processing')
