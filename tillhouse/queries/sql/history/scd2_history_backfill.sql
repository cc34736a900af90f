SELECT customer_id, scd_version, last(first_name ORDER BY last_modified) AS first_name,
    last(last_name ORDER BY last_modified) AS last_name,
    last(phone ORDER BY last_modified) AS phone, email, address_line1, city, country, loyalty_tier,
    min(last_modified) AS effective_start_date,
    lead(min(last_modified)) OVER versions AS effective_end_date,
    lead(scd_version) OVER versions IS NULL AS is_current
FROM numbered_customer_states
GROUP BY customer_id, scd_version, email, address_line1, city, country, loyalty_tier
WINDOW versions AS (PARTITION BY customer_id ORDER BY scd_version)
