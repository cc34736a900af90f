SELECT taken_at::DATE AS snapshot_date, customer_id, min(age)::INT AS recency_days,
    max(age)::INT AS tenure_days, count(*) AS frequency, count(*) FILTER (age <= 90) AS orders_90d,
    count(DISTINCT store_id) AS store_count, sum(total_amount) AS monetary
FROM (
    SELECT *, taken_at::DATE - order_date::DATE AS age
    FROM cleaned_order_rows
    JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-07-01', INTERVAL 3 MONTH)
        AS snapshots(taken_at) ON landed_at <= taken_at
    QUALIFY row_number()
        OVER (PARTITION BY taken_at, order_id ORDER BY last_modified DESC, landed_at DESC) = 1
)
WHERE order_date < taken_at AND status IN ('Delivered', 'Shipped')
GROUP BY ALL
