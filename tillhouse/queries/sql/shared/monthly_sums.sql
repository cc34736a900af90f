-- Per month with booked orders, the sums and counts that its means are made of.
SELECT *
FROM (
    SELECT order_year, order_month, year_month, count(*) AS total_orders,
        sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
        count(DISTINCT customer_id) AS unique_customers, count(total_amount) AS priced_orders
    FROM booked_orders
    GROUP BY ALL
)
LEFT JOIN (
    SELECT order_year, order_month, count(DISTINCT order_id) AS baskets,
        sum(quantity) AS units, count(*) AS line_count
    FROM silver_order_lines JOIN silver_sales_orders USING (order_id)
    GROUP BY ALL
) USING (order_year, order_month)
