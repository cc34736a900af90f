SELECT customer_id, sha256(email) AS email, sha256(phone) AS phone, email_valid, is_active,
    last_modified
FROM silver_customers
