SELECT year_month, row_number() OVER (ORDER BY year_month)::INT AS position, total_orders,
    total_revenue, unique_customers,
    rounded_ratio(total_revenue, priced_orders, 0.01) AS avg_order_value,
    rounded_ratio(units, baskets, 0.01) AS avg_basket_size,
    rounded_ratio(line_count, baskets, 0.01) AS avg_basket_lines, repeat_purchase_rate,
    coalesce(avg_ltv, 0) AS avg_customer_ltv, coalesce(median_ltv, 0) AS median_customer_ltv
FROM monthly_sums
LEFT JOIN customer_lifetime_value ON scope = 'all'
