-- The monthly KPI table without its median, which is an estimate.
SELECT order_year, order_month, year_month, total_orders, total_revenue, unique_customers,
    total_revenue / priced_orders AS avg_order_value, units / baskets AS avg_basket_size,
    line_count / baskets AS avg_basket_lines,
    (SELECT rounded_ratio(100 * count_if(frequency > 1), count(*), 0.01) FROM buyer_totals)
        AS repeat_purchase_rate,
    (SELECT coalesce(avg(monetary), 0) FROM buyer_totals) AS avg_customer_ltv
FROM monthly_sums
