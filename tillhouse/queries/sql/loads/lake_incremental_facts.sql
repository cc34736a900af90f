SELECT order_year, order_month, status, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, sum(line_total_calc)::DECIMAL(28, 2) AS revenue,
    sum(line_total_calc - quantity * coalesce(cost_price, 0)::DECIMAL(22, 2))::DECIMAL(28, 2)
        AS gross_profit,
    count(customer_sk) AS lines_with_customer
FROM order_lines_upsert
JOIN silver_sales_orders USING (order_id)
LEFT JOIN products_upsert USING (product_id)
LEFT JOIN silver_customers USING (customer_id)
GROUP BY ALL
