SELECT rule_id, rule_name, target_table, rule_type, severity, is_active,
    if(is_active, row_number()
        OVER (PARTITION BY is_active ORDER BY severity DESC NULLS FIRST, rule_id), NULL)::INT
        AS run_order,
    coalesce(logged, 0) AS checks_logged, coalesce(passed, 0) AS checks_passed, last_run_at,
    last_status
FROM data_quality_rules
LEFT JOIN (
    SELECT rule_id, count(*) AS logged, count(*) FILTER (status = 'PASS') AS passed,
        max(run_at) AS last_run_at,
        last(status ORDER BY run_at, log_id) FILTER (run_at IS NOT NULL) AS last_status
    FROM data_quality_log
    GROUP BY rule_id
) USING (rule_id)
