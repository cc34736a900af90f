SELECT row_number() OVER (ORDER BY occurred_at DESC, error_id DESC)::INT AS position, error_id,
    job_name, error_type, severity, error_message[1:100] AS message, occurred_at
FROM error_log
WHERE occurred_at > TIMESTAMP '2025-06-24'
QUALIFY position <= 50
