WITH batch AS (SELECT * FROM data_quality_log QUALIFY run_at = max(run_at) OVER ())
SELECT coalesce(status, 'UNKNOWN') AS status, count(*) AS check_count, run_at,
    (SELECT count(*) FROM batch) AS total_checks,
    (SELECT rounded_ratio(100 * count(*) FILTER (status = 'PASS'), count(*), 0.1) FROM batch)
        AS pass_rate
FROM batch
GROUP BY 1, run_at
