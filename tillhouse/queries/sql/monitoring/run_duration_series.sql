SELECT log_id, job_name, started_at, duration_seconds,
    row_number() OVER (PARTITION BY job_name ORDER BY started_at, log_id) AS point_no
FROM execution_log
WHERE status = 'SUCCESS' AND started_at > TIMESTAMP '2025-06-24'
