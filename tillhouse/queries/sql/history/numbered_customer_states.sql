-- One row per customer and change time, with its tracked values, the previous ones and its version.
SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY last_modified)::INT
    AS scd_version
FROM (
    SELECT *, lag(tracked) OVER (PARTITION BY customer_id ORDER BY last_modified) AS previous,
        tracked IS DISTINCT FROM previous AS starts
    FROM (
        SELECT *, [address_line1, city, country, email, loyalty_tier] AS tracked
        FROM cleaned_customer_rows
        QUALIFY row_number()
            OVER (PARTITION BY customer_id, last_modified ORDER BY landed_at DESC) = 1
    )
)
