-- The sources stand for what a first load extracts: their rows that changed after 1900-01-01.
SELECT layer, table_name, row_count, count(rule_id) AS rules_checked,
    count(*) FILTER (status = 'FAIL') AS rules_failed
FROM (SELECT layer, table_name, count(*) AS row_count FROM layer_records GROUP BY ALL)
LEFT JOIN (SELECT * FROM rule_results WHERE layer <> 'bronze') USING (layer, table_name)
GROUP BY ALL
