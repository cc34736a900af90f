SELECT year_month, coalesce(sum(total_amount), 0) AS order_revenue,
    coalesce(sum(total_amount) FILTER (status = 'Processing'), 0) AS processing_revenue,
    coalesce(sum(lines_total) FILTER (status <> 'Processing'), 0) AS line_revenue,
    coalesce(sum(total_amount) FILTER (status <> 'Processing' AND l.order_id IS NULL), 0)
        AS revenue_without_lines,
    order_revenue - processing_revenue - line_revenue - revenue_without_lines AS unexplained
FROM booked_orders
LEFT JOIN (
    SELECT order_id, sum(line_total_calc) AS lines_total FROM silver_order_lines GROUP BY order_id
) l USING (order_id)
GROUP BY year_month
