WITH snapshots AS (
    SELECT unnest(generate_series(date_trunc('quarter', min(order_date))::TIMESTAMP,
        TIMESTAMP '2025-07-01', INTERVAL 3 MONTH)) AS taken_at
    FROM sales_orders
), known AS (
    SELECT *
    FROM cleaned_order_rows JOIN snapshots ON landed_at <= taken_at
    QUALIFY row_number()
        OVER (PARTITION BY taken_at, order_id ORDER BY last_modified DESC, landed_at DESC) = 1
), members AS (
    SELECT taken_at::DATE AS snapshot_date, customer_id,
        min(taken_at::DATE - order_date::DATE) AS recency_days, CASE
        WHEN recency_days <= 60 AND count(*) >= 3 AND sum(total_amount) >= 1000 THEN 'Champions'
        WHEN recency_days <= 60 THEN if(count(*) >= 2, 'Loyal Customers', 'Promising')
        WHEN recency_days <= 90 AND count(*) >= 2 THEN 'At Risk'
        ELSE 'Need Attention' END AS segment
    FROM known
    WHERE order_date < taken_at AND status IN ('Delivered', 'Shipped')
    GROUP BY taken_at, customer_id
)
SELECT snapshot_date, coalesce(earlier.segment, 'No purchases') AS from_segment,
    coalesce(later.segment, 'No purchases') AS to_segment, count(*) AS customer_count
FROM members later
FULL JOIN (
    SELECT * REPLACE ((snapshot_date + INTERVAL 3 MONTH)::DATE AS snapshot_date) FROM members
) earlier USING (snapshot_date, customer_id)
WHERE snapshot_date <= DATE '2025-07-01'
GROUP BY ALL
