SELECT rule_id, total_records, passed_records, failed_records, pass_rate_pct, status, target_table
FROM rule_results
WHERE layer = 'gold'
