SELECT customer_id, customer_sk, first_name || ' ' || last_name AS full_name, first_name,
    last_name, email, phone, gender, city, country, postal_code, age,
    CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
        WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_group,
    date_of_birth, loyalty_tier, is_active, created_at, TIMESTAMP '2025-07-01' AS dim_created_at
FROM silver_customers
