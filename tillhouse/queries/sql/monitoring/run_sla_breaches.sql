SELECT log_id, run_id, job_name, status, started_at, completed_at IS NULL AS is_open,
    excess // 1000000 AS seconds_over,
    (SELECT count(*) FROM error_log e WHERE e.run_id = r.run_id AND is_resolved IS NOT TRUE)
        AS open_errors
FROM (
    SELECT *, epoch_us(coalesce(completed_at, TIMESTAMP '2025-07-01'))
        - epoch_us(started_at + INTERVAL 6 HOUR) AS excess
    FROM execution_log
) r
WHERE excess > 0
