SELECT order_id, total_amount, count(*) AS line_count, sum(line_total_calc) AS lines_total,
    total_amount - lines_total AS difference
FROM silver_sales_orders JOIN silver_order_lines USING (order_id)
GROUP BY order_id, total_amount
HAVING abs(difference) > 1
