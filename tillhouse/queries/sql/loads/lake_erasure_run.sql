WITH loads(loaded_at, watermark, visible) AS (VALUES
    (TIMESTAMP '2025-01-01', TIMESTAMP '1900-01-01', TIMESTAMP '2025-01-01'),
    (TIMESTAMP '2025-04-01', TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01'),
    (TIMESTAMP '2025-07-01', TIMESTAMP '2025-04-01', TIMESTAMP 'infinity')
), offered AS (
    SELECT later.loaded_at, table_name, id, landed_at
    FROM source_rows
    JOIN loads ON changed_at > loads.watermark AND landed_at <= loads.visible
    JOIN loads later ON later.loaded_at >= loads.loaded_at
    QUALIFY is_valid AND row_number() OVER (
        PARTITION BY later.loaded_at, table_name, id ORDER BY changed_at DESC, landed_at DESC) = 1
), states AS (
    SELECT *, if(is_active, [address_line1, city, country, email, loyalty_tier], NULL) AS tracked,
        lead(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS next_load
    FROM (
        SELECT DISTINCT c.*, loaded_at
        FROM offered o JOIN cleaned_customer_rows c ON customer_id = id AND c.landed_at = o.landed_at
        WHERE table_name = 'customers'
    )
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY loaded_at)::INT
        AS scd_version
    FROM (
        SELECT *, is_active AND tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS starts
        FROM states
    )
), versions AS (
    SELECT customer_id, scd_version, customer_sk, sha256(email) AS email,
        sha256(last(phone ORDER BY loaded_at)) AS phone, country, loyalty_tier,
        min(loaded_at) AS effective_start_date,
        last(next_load ORDER BY loaded_at) AS effective_end_date,
        bool_or(next_load IS NULL) AS is_current
    FROM numbered
    WHERE is_active
    GROUP BY ALL
), stored AS (
    SELECT table_name, id, arg_max(landed_at, loaded_at) AS landed_at FROM offered GROUP BY ALL
), sales AS (
    SELECT customer_id, count(DISTINCT line_id) AS fact_lines
    FROM sales_order_lines l
    JOIN sales_orders o USING (order_id)
    JOIN stored a ON (a.table_name, a.id, a.landed_at) = ('sales_order_lines', line_id, l.landed_at)
    JOIN stored b ON (b.table_name, b.id, b.landed_at) = ('sales_orders', order_id, o.landed_at)
    GROUP BY ALL
)
SELECT v.*, present.email AS dim_email, coalesce(fact_lines, 0) AS fact_lines,
    if(sales.fact_lines > 0, coalesce(present.customer_sk, sha256(v.customer_id::VARCHAR)), NULL)
        AS fact_customer_sk
FROM versions v
LEFT JOIN versions present ON present.customer_id = v.customer_id AND present.is_current
LEFT JOIN sales ON sales.customer_id = v.customer_id
