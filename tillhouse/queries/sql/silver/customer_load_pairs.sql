-- Each customer's row of the June load, if any, beside that of the July load.
SELECT n.customer_id, if(o.customer_id IS NULL, NULL, o) AS stored_row, n AS incoming_row,
    o.customer_id IS NULL AS is_new,
    [o.address_line1, o.city, o.country, o.email, o.loyalty_tier]
        IS DISTINCT FROM [n.address_line1, n.city, n.country, n.email, n.loyalty_tier] AS differs
FROM silver_customers n
LEFT JOIN (
    SELECT *
    FROM cleaned_customer_rows
    WHERE landed_at <= TIMESTAMP '2025-06-01'
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY last_modified DESC, landed_at DESC) = 1
) o ON o.customer_id = n.customer_id
