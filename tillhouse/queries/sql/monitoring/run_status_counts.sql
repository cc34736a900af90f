SELECT status, count(*) AS run_count,
    row_number() OVER (ORDER BY count(*) DESC, status)::INT AS position
FROM execution_log
WHERE started_at >= TIMESTAMP '2025-06-24'
GROUP BY status
