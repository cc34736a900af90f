SELECT target_table, count(*) AS rules_checked, count(*) FILTER (status = 'PASS') AS pass_count,
    count(*) FILTER (status = 'WARNING') AS warning_count,
    count(*) FILTER (status = 'FAIL') AS fail_count,
    coalesce(string_agg(rule_name, ',' ORDER BY rule_id) FILTER (status = 'FAIL'), '')
        AS failed_rules,
    bool_or(fail_count > 0) OVER () AS halted
FROM rule_results
WHERE layer = 'silver'
GROUP BY target_table
