WITH remaining AS (
    SELECT *, date_trunc('month', order_date) AS month,
        status IN ('Delivered', 'Shipped', 'Processing') AS booked
    FROM stream_change_feed_merge
), sold AS (
    SELECT month, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
        sum(total_amount)::DECIMAL(28, 2) AS total_revenue,
        count(DISTINCT customer_id) FILTER (month = cohort) AS new_customers
    FROM (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM remaining WHERE booked)
    GROUP BY month
), lined AS (
    SELECT month, count(*) AS line_count,
        (sum(line_total_calc) FILTER (booked))::DECIMAL(28, 2) AS line_revenue,
        (sum(line_total_calc - quantity * coalesce(cost_price, 0)::DECIMAL(22, 2))
            FILTER (booked))::DECIMAL(28, 2) AS gross_profit
    FROM silver_order_lines
    JOIN remaining USING (order_id)
    LEFT JOIN silver_products USING (product_id)
    GROUP BY month
)
SELECT year(month)::INT AS order_year, month(month)::INT AS order_month,
    coalesce(total_orders, 0) AS total_orders, coalesce(unique_customers, 0) AS unique_customers,
    total_revenue, coalesce(new_customers, 0) AS new_customers,
    coalesce(line_count, 0) AS line_count, line_revenue, gross_profit
FROM sold FULL JOIN lined USING (month)
