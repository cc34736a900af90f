SELECT * EXCLUDE (landed_at)
FROM cleaned_product_rows
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_modified DESC, landed_at DESC) = 1
    AND unit_price > 0
