SELECT category, count(DISTINCT product_id) AS product_count, count(*) AS line_count,
    if(bool_or(quantity_varies), sum(x * y) / sum(x * x), 0) AS elasticity,
    if(bool_or(quantity_varies), sum(x * y) ^ 2 / (sum(x * x) * sum(y * y)), NULL) AS r_squared
FROM (
    SELECT category, product_id, ln(f.unit_price) - avg(ln(f.unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y,
        count(DISTINCT quantity) OVER product > 1 AS quantity_varies
    FROM gold_fact_sales f
    JOIN gold_dim_product USING (product_id)
    WHERE status IN ('Delivered', 'Shipped')
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT f.unit_price) OVER product > 1
)
GROUP BY category
