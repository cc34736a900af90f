WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || email AS contact FROM silver_customers WHERE email <> ''
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM silver_customers
    WHERE length(digits) >= 7
), reached AS (
    SELECT customer_id, customer_id AS member FROM silver_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r
    JOIN contacts a ON a.customer_id = r.member
    JOIN contacts b USING (contact)
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
