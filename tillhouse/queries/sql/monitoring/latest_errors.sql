SELECT row_number() OVER (ORDER BY occurred_at DESC NULLS LAST, error_id DESC)::INT AS position,
    error_id, run_id, job_name, error_type, severity, error_message, source_table, target_table,
    record_count, is_resolved, occurred_at
FROM error_log
QUALIFY position <= 50
