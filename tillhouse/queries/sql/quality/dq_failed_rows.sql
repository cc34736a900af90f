SELECT rule_id, record_id, target_table, target_column, severity
FROM rule_findings
WHERE layer = 'silver'
QUALIFY breaks
    OR rule_type = 'unique' AND record_id > min(record_id) OVER (PARTITION BY rule_id, value)
