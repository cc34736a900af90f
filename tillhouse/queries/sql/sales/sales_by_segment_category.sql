SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY segment), 0) AS revenue_share
FROM (
    SELECT segment, coalesce(category, 'Unknown') AS category,
        count(DISTINCT customer_id) AS customer_count, sum(quantity)::BIGINT AS units,
        sum(line_amount) AS revenue, sum(gross_profit) AS gross_profit
    FROM gold_fact_sales
    JOIN gold_customer_segments USING (customer_id)
    LEFT JOIN gold_dim_product USING (product_id)
    WHERE status IN ('Delivered', 'Shipped')
    GROUP BY ALL
)
