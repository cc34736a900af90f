SELECT row_number() OVER (ORDER BY margin_pct DESC NULLS LAST, product_id)::INT AS position,
    product_id, product_name, category, unit_price, cost_price, margin_pct
FROM silver_products
QUALIFY position <= 10
