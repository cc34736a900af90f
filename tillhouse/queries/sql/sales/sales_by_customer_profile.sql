SELECT order_year, coalesce(age_group, 'Unknown') AS age_group,
    coalesce(loyalty_tier, 'Unknown') AS loyalty_tier,
    coalesce(store_type, 'Unknown') AS store_type,
    coalesce(margin_category, 'Unknown') AS margin_category, count(*) AS line_count,
    count(DISTINCT customer_id) AS customer_count, sum(quantity)::BIGINT AS units,
    sum(line_amount) AS revenue, sum(gross_profit) AS gross_profit
FROM booked_facts
LEFT JOIN gold_dim_customer USING (customer_id)
LEFT JOIN gold_dim_store USING (store_id)
LEFT JOIN gold_dim_product USING (product_id)
GROUP BY ALL
