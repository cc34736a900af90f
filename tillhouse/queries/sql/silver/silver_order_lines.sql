SELECT * EXCLUDE (landed_at)
FROM cleaned_line_rows
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY last_modified DESC, landed_at DESC) = 1
    AND quantity > 0 AND unit_price > 0
