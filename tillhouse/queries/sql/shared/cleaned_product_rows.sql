-- Every raw product row, cleaned.
SELECT product_id, upper(trim(product_code, ' ')) AS product_code,
    trim(product_name, ' ') AS product_name, title_case(category) AS category,
    title_case(subcategory) AS subcategory, trim(brand, ' ') AS brand, unit_price, cost_price,
    CASE WHEN cost_price > 0
        THEN rounded_ratio(100::BIGINT * (unit_price - cost_price), unit_price, 0.01)
    END::DECIMAL(18, 2) AS margin_pct,
    weight_kg, is_active, created_at, last_modified, landed_at
FROM products
