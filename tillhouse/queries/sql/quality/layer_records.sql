-- Every row of every table of the three layers, as JSON so that a rule can name any column.
SELECT 'bronze' AS layer, 'customers' AS table_name, customer_id AS record_id, to_json(t) AS record
FROM customers t
UNION ALL SELECT 'bronze', 'products', product_id, to_json(t) FROM products t
UNION ALL SELECT 'bronze', 'stores', store_id, to_json(t) FROM stores t
UNION ALL SELECT 'bronze', 'sales_orders', order_id, to_json(t) FROM sales_orders t
UNION ALL SELECT 'bronze', 'sales_order_lines', line_id, to_json(t) FROM sales_order_lines t
UNION ALL SELECT 'silver', 'customers', customer_id, to_json(t) FROM silver_customers t
UNION ALL SELECT 'silver', 'products', product_id, to_json(t) FROM silver_products t
UNION ALL SELECT 'silver', 'stores', store_id, to_json(t) FROM silver_stores t
UNION ALL SELECT 'silver', 'sales_orders', order_id, to_json(t) FROM silver_sales_orders t
UNION ALL SELECT 'silver', 'order_lines', line_id, to_json(t) FROM silver_order_lines t
UNION ALL SELECT 'gold', 'dim_date', NULL, to_json(t) FROM gold_dim_date t
UNION ALL SELECT 'gold', 'dim_customer', NULL, to_json(t) FROM gold_dim_customer t
UNION ALL SELECT 'gold', 'dim_product', NULL, to_json(t) FROM gold_dim_product t
UNION ALL SELECT 'gold', 'dim_store', NULL, to_json(t) FROM gold_dim_store t
UNION ALL SELECT 'gold', 'fact_sales', NULL, to_json(t) FROM gold_fact_sales t
UNION ALL SELECT 'gold', 'agg_monthly_kpis', NULL, to_json(t) FROM exact_monthly_kpis t
UNION ALL SELECT 'gold', 'cohort_analysis', NULL, to_json(t) FROM gold_cohort_analysis t
UNION ALL SELECT 'gold', 'customer_segments', NULL, to_json(t) FROM gold_customer_segments t
