SELECT *
FROM (
    SELECT count(*) AS run_count,
        rounded_ratio(100 * count(*) FILTER (status = 'SUCCESS'), count(*), 0.1) AS success_rate,
        coalesce(sum(rows_written) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_written
    FROM execution_log
    WHERE started_at > TIMESTAMP '2025-06-30'
), (
    SELECT count(*) AS check_count,
        rounded_ratio(100 * count(*) FILTER (status = 'PASS'), count(*), 0.1) AS dq_pass_rate
    FROM data_quality_log
    WHERE run_at > TIMESTAMP '2025-06-30'
)
