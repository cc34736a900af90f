WITH activity AS (
    SELECT cohort, date_diff('month', cohort, order_date)::INT AS order_period_months,
        count(DISTINCT customer_id) AS active_customers
    FROM (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
        FROM booked_orders
    )
    GROUP BY ALL
)
SELECT year(a.cohort)::INT AS cohort_year, month(a.cohort)::INT AS cohort_month,
    a.order_period_months, strftime(a.cohort, '%Y-%m') AS cohort_label, a.active_customers,
    s.active_customers AS cohort_size,
    rounded_ratio(100 * a.active_customers, s.active_customers, 0.01) AS retention_rate
FROM activity a
JOIN activity s ON s.cohort = a.cohort AND s.order_period_months = 0
