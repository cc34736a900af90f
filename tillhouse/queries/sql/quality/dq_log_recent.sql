SELECT row_number() OVER (ORDER BY run_at DESC NULLS LAST, log_id DESC)::INT AS position, log_id,
    rule_id, run_id, target_table, target_column, rule_type, total_records, failed_records,
    round(pass_rate_pct, 2) AS pass_rate_pct, status, severity, run_at
FROM data_quality_log
QUALIFY position <= 100
