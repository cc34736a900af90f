SELECT line_id, order_id, customer_id, store_id, product_id, order_date_key, status, quantity,
    line_amount, gross_profit
FROM gold_fact_sales
