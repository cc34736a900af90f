-- A row reaches bronze with load 1 if it had landed, and with load 2 if it changed since.
WITH loads(load_no, with_second) AS (VALUES (1, false), (2, true)),
bronze AS (
    SELECT *, (landed_at <= TIMESTAMP '2025-06-01' AND changed_at > TIMESTAMP '1900-01-01')::INT
        + (with_second AND changed_at > TIMESTAMP '2025-06-01')::INT AS copies
    FROM source_rows, loads
    WHERE copies > 0
), offered AS (
    SELECT *
    FROM bronze
    QUALIFY is_valid AND row_number()
        OVER (PARTITION BY load_no, table_name, id ORDER BY changed_at DESC, landed_at DESC) = 1
), silver AS (
    SELECT l.load_no, table_name, id, arg_max(landed_at, o.load_no) AS landed_at
    FROM offered o JOIN loads l ON o.load_no <= l.load_no
    GROUP BY ALL
), versions AS (
    SELECT l.load_no, count(DISTINCT (id, address_line1, city, country, email, loyalty_tier)) AS n
    FROM silver s
    JOIN loads l ON s.load_no <= l.load_no
    JOIN cleaned_customer_rows c ON customer_id = id AND c.landed_at = s.landed_at
    WHERE table_name = 'customers'
    GROUP BY ALL
), stored_orders AS (
    SELECT DISTINCT load_no, order_id, customer_id, status, date_trunc('month', order_date) AS month
    FROM silver s JOIN cleaned_order_rows o ON order_id = id AND o.landed_at = s.landed_at
    WHERE table_name = 'sales_orders'
), stored_lines AS (
    SELECT DISTINCT load_no, line_id, order_id
    FROM silver s JOIN sales_order_lines l ON line_id = id AND l.landed_at = s.landed_at
    WHERE table_name = 'sales_order_lines'
), booked AS (
    SELECT *, min(month) OVER (PARTITION BY load_no, customer_id) AS cohort
    FROM stored_orders
    WHERE status IN ('Delivered', 'Shipped', 'Processing')
), counts(layer, table_name, load_no, n) AS (
    SELECT 'bronze', table_name, load_no, sum(copies)::BIGINT FROM bronze GROUP BY ALL
    UNION ALL SELECT 'silver', 'customers', load_no, n FROM versions
    UNION ALL SELECT 'silver', replace(table_name, 'sales_order_', 'order_'), load_no, count(*)
        FROM silver WHERE table_name <> 'customers' GROUP BY ALL
    UNION ALL SELECT 'gold', 'dim_' || table_name[:-2], load_no, count(*)
        FROM silver WHERE table_name NOT LIKE 'sales%' GROUP BY ALL
    UNION ALL SELECT 'gold', 'dim_date', load_no, count(*) FROM gold_dim_date, loads GROUP BY ALL
    UNION ALL SELECT 'gold', 'fact_sales', load_no, count(*)
        FROM stored_lines JOIN stored_orders USING (load_no, order_id) GROUP BY ALL
    UNION ALL SELECT 'gold', 'agg_monthly_kpis', load_no, count(DISTINCT month)
        FROM booked GROUP BY ALL
    UNION ALL SELECT 'gold', 'cohort_analysis', load_no, count(DISTINCT (cohort, month))
        FROM booked GROUP BY ALL
    UNION ALL SELECT 'gold', 'customer_segments', load_no, count(DISTINCT customer_id)
        FROM booked WHERE status <> 'Processing' GROUP BY ALL
)
SELECT layer, table_name, max(if(load_no = 1, n, 0)) AS rows_first,
    max(if(load_no = 2, n, 0)) AS rows_second
FROM counts
GROUP BY ALL
