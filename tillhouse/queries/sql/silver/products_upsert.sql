WITH ranked AS (
    SELECT *, landed_at <= TIMESTAMP '2025-06-01' AS early,
        row_number() OVER (PARTITION BY product_id ORDER BY last_modified DESC, landed_at DESC) = 1
            AS is_incoming,
        early AND row_number()
            OVER (PARTITION BY product_id, early ORDER BY last_modified DESC, landed_at DESC) = 1
            AS is_stored
    FROM (SELECT DISTINCT * FROM cleaned_product_rows)
)
SELECT product_id, product_code, product_name, category, unit_price, cost_price, margin_pct,
    is_active, last_modified,
    CASE WHEN early THEN 'kept' WHEN bool_or(is_stored) OVER id THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM ranked
WHERE (is_incoming OR is_stored) AND unit_price > 0
WINDOW id AS (PARTITION BY product_id)
QUALIFY is_incoming OR NOT bool_or(is_incoming) OVER id
