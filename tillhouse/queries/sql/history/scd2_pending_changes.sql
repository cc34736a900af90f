-- The next load sees the rows that had landed by June, and those that changed since.
WITH latest AS (
    SELECT customer_id, is_next, {address_line1: address_line1, city: city, country: country,
        email: email, loyalty_tier: loyalty_tier} AS tracked
    FROM cleaned_customer_rows, (VALUES (false), (true)) AS loads(is_next)
    WHERE landed_at <= TIMESTAMP '2025-06-01' OR is_next AND last_modified > TIMESTAMP '2025-06-01'
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, is_next ORDER BY last_modified DESC, landed_at DESC) = 1
), pairs AS (
    SELECT n.customer_id, o.tracked AS stored_row, n.tracked AS incoming_row
    FROM latest n LEFT JOIN latest o ON o.customer_id = n.customer_id AND NOT o.is_next
    WHERE n.is_next AND n.tracked IS DISTINCT FROM o.tracked
)
SELECT customer_id, if(stored_row IS NULL, 'INSERT', 'UPDATE') AS change_type,
    array_to_string([
        name FOR name IN ['address_line1', 'city', 'country', 'email', 'loyalty_tier']
        IF (to_json(stored_row) ->> name) IS DISTINCT FROM (to_json(incoming_row) ->> name)
    ], ',') AS changed_columns,
    stored_row.address_line1 AS old_address_line1, incoming_row.address_line1 AS new_address_line1,
    stored_row.city AS old_city, incoming_row.city AS new_city,
    stored_row.country AS old_country, incoming_row.country AS new_country,
    stored_row.email AS old_email, incoming_row.email AS new_email,
    stored_row.loyalty_tier AS old_loyalty_tier, incoming_row.loyalty_tier AS new_loyalty_tier
FROM pairs
