SELECT table_name, count(*) AS rows_before,
    count(*) FILTER (logged_at < TIMESTAMP '2025-04-02') AS rows_removed,
    rows_before - rows_removed AS rows_kept,
    min(logged_at) FILTER (logged_at >= TIMESTAMP '2025-04-02') AS oldest_kept
FROM (
    SELECT 'execution_log' AS table_name, started_at AS logged_at FROM execution_log
    UNION ALL SELECT 'error_log', occurred_at FROM error_log
    UNION ALL SELECT 'data_quality_log', run_at FROM data_quality_log
    UNION ALL SELECT 'job_metrics', recorded_at FROM job_metrics
)
GROUP BY table_name
