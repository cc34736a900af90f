SELECT line_id, order_id, order_number, customer_id,
    coalesce(c.customer_sk, sha256(customer_id::VARCHAR)) AS customer_sk, store_id, product_id,
    strftime(order_date, '%Y%m%d')::INT AS order_date_key, order_date, order_year, order_month,
    status, payment_method, quantity, l.unit_price, discount_amt, line_total_calc AS line_amount,
    (line_total_calc - quantity * coalesce(cost_price, 0)::DECIMAL(22, 2))::DECIMAL(23, 2)
        AS gross_profit,
    shipping_cost
FROM silver_order_lines l
JOIN silver_sales_orders USING (order_id)
LEFT JOIN silver_customers c USING (customer_id)
LEFT JOIN silver_products USING (product_id)
