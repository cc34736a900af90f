SELECT product_id, product_code, product_name, category, subcategory, brand, unit_price,
    cost_price, margin_pct,
    CASE WHEN margin_pct >= 50 THEN 'High Margin' WHEN margin_pct >= 30 THEN 'Mid Margin'
        WHEN margin_pct >= 10 THEN 'Low Margin' ELSE 'Unknown' END AS margin_category,
    weight_kg, is_active, created_at
FROM silver_products
