-- The rows of all five sources, reduced to what they have in common.
SELECT 'customers' AS table_name, customer_id AS id, last_modified AS changed_at, landed_at,
    true AS is_valid, t::VARCHAR AS whole_row
FROM customers t
UNION ALL
SELECT 'products', product_id, last_modified, landed_at, unit_price > 0, t::VARCHAR
FROM products t
UNION ALL
SELECT 'stores', store_id, created_at, landed_at, true, t::VARCHAR
FROM stores t
UNION ALL
SELECT 'sales_orders', order_id, last_modified, landed_at, true, t::VARCHAR
FROM sales_orders t
UNION ALL
SELECT 'sales_order_lines', line_id, last_modified, landed_at, quantity > 0 AND unit_price > 0,
    t::VARCHAR
FROM sales_order_lines t
