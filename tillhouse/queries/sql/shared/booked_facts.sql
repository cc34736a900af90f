SELECT * FROM gold_fact_sales WHERE status IN ('Delivered', 'Shipped', 'Processing')
