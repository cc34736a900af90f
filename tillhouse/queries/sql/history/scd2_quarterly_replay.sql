WITH loaded AS (
    SELECT c.*, merged_at, [address_line1, city, country, email, loyalty_tier] AS tracked
    FROM cleaned_customer_rows c
    JOIN generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2025-07-01', INTERVAL 3 MONTH)
        AS merges(merged_at) ON landed_at <= merged_at OR merged_at = TIMESTAMP '2025-07-01'
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, merged_at ORDER BY last_modified DESC, landed_at DESC) = 1
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY merged_at)::INT
        AS scd_version
    FROM (
        SELECT *, tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY customer_id ORDER BY merged_at) AS starts
        FROM loaded
    )
)
SELECT customer_id, scd_version, last(first_name ORDER BY merged_at) AS first_name,
    last(last_name ORDER BY merged_at) AS last_name, last(phone ORDER BY merged_at) AS phone,
    email, address_line1, city, country, loyalty_tier, min(merged_at) AS effective_start_date,
    lead(min(merged_at)) OVER versions AS effective_end_date,
    lead(scd_version) OVER versions IS NULL AS is_current
FROM numbered
GROUP BY customer_id, scd_version, email, address_line1, city, country, loyalty_tier
WINDOW versions AS (PARTITION BY customer_id ORDER BY scd_version)
