WITH ranked AS (
    SELECT *, landed_at <= TIMESTAMP '2025-06-01' AS early,
        row_number() OVER (PARTITION BY line_id ORDER BY last_modified DESC, landed_at DESC) = 1
            AS is_incoming,
        early AND row_number()
            OVER (PARTITION BY line_id, early ORDER BY last_modified DESC, landed_at DESC) = 1
            AS is_stored
    FROM (SELECT DISTINCT * FROM cleaned_line_rows)
)
SELECT line_id, order_id, product_id, quantity, unit_price, discount_amt, line_total_calc,
    last_modified,
    CASE WHEN early THEN 'kept' WHEN bool_or(is_stored) OVER id THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM ranked
WHERE (is_incoming OR is_stored) AND quantity > 0 AND unit_price > 0
WINDOW id AS (PARTITION BY line_id)
QUALIFY is_incoming OR NOT bool_or(is_incoming) OVER id
