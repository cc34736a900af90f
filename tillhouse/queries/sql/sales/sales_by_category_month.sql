SELECT strftime(order_date, '%Y-%m') AS year_month, coalesce(category, 'Unknown') AS category,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
    sum(line_amount) AS revenue, sum(gross_profit) AS gross_profit
FROM booked_facts
LEFT JOIN gold_dim_product USING (product_id)
GROUP BY ALL
