SELECT run_at::DATE AS check_day, target_table, count(*) AS check_count,
    count(*) FILTER (status = 'FAIL') AS fail_count,
    rounded_ratio(100 * count(*) FILTER (status = 'PASS'), count(*), 0.1) AS pass_rate
FROM data_quality_log
WHERE run_at IS NOT NULL
GROUP BY ALL
