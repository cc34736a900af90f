SELECT store_id, 'FY' || order_year || 'Q' || quarter(order_date) AS fiscal_period, store_name,
    store_type, region, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, sum(quantity)::BIGINT AS units,
    sum(line_amount) AS revenue, sum(gross_profit) AS gross_profit,
    sum(shipping_cost) FILTER (is_first_line) AS shipping_total
FROM (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY order_id) AS is_first_line
    FROM booked_facts
)
LEFT JOIN gold_dim_store USING (store_id)
GROUP BY ALL
