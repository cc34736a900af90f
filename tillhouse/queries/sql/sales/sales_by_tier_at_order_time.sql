SELECT year_month,
    if(s.customer_id IS NULL, 'No history', coalesce(s.loyalty_tier, 'Unknown')) AS loyalty_tier,
    count(*) AS total_orders, count(DISTINCT o.customer_id) AS unique_customers,
    sum(total_amount) AS total_revenue
FROM booked_orders o
ASOF LEFT JOIN numbered_customer_states s
    ON s.customer_id = o.customer_id AND s.last_modified <= o.order_date
GROUP BY ALL
