-- Every raw order line row with its total.
SELECT line_id, order_id, product_id, quantity, unit_price, discount_amt,
    (quantity * unit_price::DECIMAL(22, 2) - discount_amt)::DECIMAL(22, 2) AS line_total_calc,
    created_at, last_modified, landed_at
FROM sales_order_lines
