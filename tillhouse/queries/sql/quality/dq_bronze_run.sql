SELECT rule_id, total_records, passed_records, failed_records, pass_rate_pct, status
FROM rule_results
WHERE layer = 'bronze' AND extract_at IS NULL
