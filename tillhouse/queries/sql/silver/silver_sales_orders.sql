SELECT * EXCLUDE (landed_at)
FROM cleaned_order_rows
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_modified DESC, landed_at DESC) = 1
