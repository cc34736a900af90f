SELECT customer_id, scd_version, main.customer_sk, fresh.first_name, fresh.last_name, fresh.phone,
    main.email, main.address_line1, main.city, main.country, main.loyalty_tier, main.postal_code,
    effective_start_date, effective_end_date, effective_end_date IS NULL AS is_current
FROM (
    SELECT customer_id, 1 AS scd_version, stored_row AS main,
        if(differs, stored_row, incoming_row) AS fresh,
        TIMESTAMP '2025-06-01' AS effective_start_date,
        if(differs, TIMESTAMP '2025-07-01', NULL) AS effective_end_date
    FROM customer_load_pairs
    WHERE NOT is_new
    UNION ALL
    SELECT customer_id, if(is_new, 1, 2), incoming_row, incoming_row, TIMESTAMP '2025-07-01', NULL
    FROM customer_load_pairs
    WHERE differs
)
