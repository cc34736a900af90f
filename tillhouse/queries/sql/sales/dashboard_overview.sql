SELECT year_month, total_orders, unique_customers, total_revenue,
    rounded_ratio(total_revenue, priced_orders, 0.01) AS avg_order_value,
    (SELECT pass_rate FROM dq_latest_batch WHERE status = 'PASS') AS dq_pass_rate
FROM (SELECT max(year_month) AS year_month FROM monthly_sums)
LEFT JOIN monthly_sums USING (year_month)
