WITH old_lines AS (
    SELECT *
    FROM cleaned_line_rows
    WHERE landed_at <= TIMESTAMP '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY last_modified DESC, landed_at DESC) = 1
        AND quantity > 0 AND unit_price > 0
), old_orders AS (
    SELECT *
    FROM cleaned_order_rows
    WHERE landed_at <= TIMESTAMP '2025-06-30'
    QUALIFY row_number()
        OVER (PARTITION BY order_id ORDER BY last_modified DESC, landed_at DESC) = 1
)
SELECT order_year, order_month, coalesce(b.line_count, 0) AS lines_before,
    coalesce(a.line_count, 0) AS lines_after, b.revenue AS revenue_before,
    a.revenue AS revenue_after, coalesce(a.delivered, 0) AS delivered_lines_after
FROM (
    SELECT order_year, order_month, count(*) AS line_count, sum(line_total_calc) AS revenue
    FROM old_lines JOIN old_orders USING (order_id)
    GROUP BY ALL
) b
FULL JOIN (
    SELECT order_year, order_month, count(*) AS line_count, sum(line_amount) AS revenue,
        count(*) FILTER (status = 'Delivered') AS delivered
    FROM gold_fact_sales
    GROUP BY ALL
) a USING (order_year, order_month)
