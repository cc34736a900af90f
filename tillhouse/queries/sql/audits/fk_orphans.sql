SELECT 'order_customer' AS relation, order_id AS child_id, customer_id AS missing_id,
    'absent' AS reason
FROM silver_sales_orders ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT 'order_store', order_id, store_id, 'absent'
FROM silver_sales_orders ANTI JOIN stores USING (store_id)
UNION ALL
SELECT 'line_order', line_id, order_id, 'absent'
FROM silver_order_lines ANTI JOIN sales_orders USING (order_id)
UNION ALL
SELECT 'line_product', line_id, product_id,
    if(product_id IN (SELECT product_id FROM products), 'rejected', 'absent')
FROM silver_order_lines ANTI JOIN silver_products USING (product_id)
