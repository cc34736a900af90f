SELECT unnest(['customers', 'products', 'stores', 'sales_orders', 'sales_order_lines'])
    AS table_name
