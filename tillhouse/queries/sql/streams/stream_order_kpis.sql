SELECT order_date::DATE AS order_day, store_id, count(*) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, sum(total_amount) AS total_revenue
FROM booked_orders
GROUP BY ALL
