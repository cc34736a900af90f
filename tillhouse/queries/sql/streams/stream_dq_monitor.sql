SELECT extract_at AS landed_at, rule_id, total_records, passed_records, failed_records,
    pass_rate_pct, status
FROM rule_results
WHERE extract_at IS NOT NULL
