SELECT customer_id, h.scd_version, sha256(h.email) AS email, sha256(h.phone) AS phone, h.country,
    h.loyalty_tier, h.effective_start_date,
    if(h.is_current AND NOT c.is_active, TIMESTAMP '2025-07-01', h.effective_end_date)
        AS effective_end_date,
    h.is_current AND c.is_active AS is_current, NOT c.is_active AS is_erased
FROM scd2_history_backfill h
JOIN silver_customers c USING (customer_id)
