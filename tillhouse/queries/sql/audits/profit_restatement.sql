WITH earlier_products AS (
    SELECT product_id, cost_price
    FROM products
    WHERE landed_at <= TIMESTAMP '2025-06-01'
    QUALIFY unit_price > 0 AND row_number()
        OVER (PARTITION BY product_id ORDER BY last_modified DESC, landed_at DESC) = 1
), earlier_orders AS (
    SELECT order_id, order_year, order_month
    FROM cleaned_order_rows
    WHERE landed_at <= TIMESTAMP '2025-06-01'
    QUALIFY status IN ('Delivered', 'Shipped', 'Processing') AND row_number()
        OVER (PARTITION BY order_id ORDER BY last_modified DESC, landed_at DESC) = 1
), earlier_lines AS (
    SELECT order_id, product_id, quantity, line_total_calc AS line_amount
    FROM cleaned_line_rows
    WHERE landed_at <= TIMESTAMP '2025-06-01'
    QUALIFY quantity > 0 AND unit_price > 0 AND row_number()
        OVER (PARTITION BY line_id ORDER BY last_modified DESC, landed_at DESC) = 1
), costed AS (
    SELECT printf('%04d-%02d', order_year, order_month) AS year_month, product_id, quantity,
        line_amount, coalesce(e.cost_price, 0)::DECIMAL(22, 2) AS cost_before,
        coalesce(p.cost_price, 0)::DECIMAL(22, 2) AS cost_after
    FROM earlier_lines
    JOIN earlier_orders USING (order_id)
    LEFT JOIN earlier_products e USING (product_id)
    LEFT JOIN products_upsert p USING (product_id)
    WHERE line_amount IS NOT NULL
)
SELECT year_month, count(*) AS line_count,
    count(*) FILTER (cost_before <> cost_after) AS restated_lines,
    count(DISTINCT product_id) FILTER (cost_before <> cost_after) AS restated_products,
    sum(line_amount - quantity * cost_before)::DECIMAL(28, 2) AS profit_before,
    sum(line_amount - quantity * cost_after)::DECIMAL(28, 2) AS profit_after
FROM costed
GROUP BY year_month
