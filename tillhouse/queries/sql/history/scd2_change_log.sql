SELECT customer_id, scd_version, last_modified AS changed_at,
    if(scd_version = 1, 'INSERT', 'UPDATE') AS change_type,
    array_to_string([
        name FOR name, i IN ['address_line1', 'city', 'country', 'email', 'loyalty_tier']
        IF previous[i] IS DISTINCT FROM tracked[i]
    ], ',') AS changed_columns,
    previous[1] AS old_address_line1, address_line1 AS new_address_line1,
    previous[2] AS old_city, city AS new_city,
    previous[3] AS old_country, country AS new_country,
    previous[4] AS old_email, email AS new_email,
    previous[5] AS old_loyalty_tier, loyalty_tier AS new_loyalty_tier
FROM numbered_customer_states
WHERE starts
