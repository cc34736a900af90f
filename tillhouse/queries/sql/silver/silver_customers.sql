SELECT * EXCLUDE (landed_at), TIMESTAMP '2025-07-01' AS effective_start_date,
    NULL::TIMESTAMP AS effective_end_date, true AS is_current, 1 AS scd_version
FROM cleaned_customer_rows
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_modified DESC, landed_at DESC) = 1
