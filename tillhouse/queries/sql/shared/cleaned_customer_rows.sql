-- Every raw customer row, cleaned.
SELECT customer_id, sha256(customer_id || '|' || lower(trim(email, ' '))) AS customer_sk,
    title_case(first_name) AS first_name, title_case(last_name) AS last_name,
    lower(trim(email, ' ')) AS email,
    regexp_full_match(trim(email, ' '), '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+') AS email_valid,
    phone, address_line1, address_line2, title_case(city) AS city,
    upper(trim(country, ' ')) AS country, postal_code, date_of_birth,
    floor((DATE '2025-07-01' - date_of_birth) / 365.25)::INT AS age,
    upper(trim(gender, ' ')) AS gender, title_case(loyalty_tier) AS loyalty_tier,
    created_at, last_modified, is_active, landed_at
FROM customers
