SELECT job_name, count(*) AS run_count, count(*) FILTER (status = 'FAILED') AS failed_count,
    count(*) FILTER (status = 'RUNNING') AS open_count,
    rounded_ratio(100 * count(*) FILTER (succeeded), count(*), 0.1) AS success_rate,
    rounded_ratio(sum(seconds) * 10, count(seconds) * 10, 0.1) AS avg_duration_secs,
    max(started_at) FILTER (succeeded) AS last_success_at
FROM (
    SELECT *, status = 'SUCCESS' AS succeeded, if(succeeded, duration_seconds, NULL) AS seconds
    FROM execution_log
)
WHERE started_at > TIMESTAMP '2025-06-01'
GROUP BY job_name
