-- Every raw order row, cleaned.
SELECT order_id, upper(trim(order_number, ' ')) AS order_number, customer_id, store_id,
    order_date, required_date, shipped_date, title_case(status) AS status,
    if(shipping_cost < 0, 0, shipping_cost)::DECIMAL(8, 2) AS shipping_cost,
    if(discount_pct < 0 OR discount_pct > 100, 0, discount_pct)::DECIMAL(5, 2) AS discount_pct,
    tax_amount, total_amount, title_case(payment_method) AS payment_method, notes,
    created_at, last_modified,
    if(lower(trim(status, ' ')) = 'cancelled', false, total_amount = 0) AS is_suspicious,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, landed_at
FROM sales_orders
