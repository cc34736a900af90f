SELECT row_number() OVER (ORDER BY started_at DESC, log_id DESC)::INT AS position, log_id, run_id,
    job_name, layer, status, rows_read, rows_written, started_at, completed_at,
    round(duration_seconds, 1) AS duration_secs, error_message
FROM execution_log
QUALIFY position <= 50
