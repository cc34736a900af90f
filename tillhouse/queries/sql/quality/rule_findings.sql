-- One row per usable active rule and record. Raw orders come a second time, by extract.
SELECT r.*, layer, table_name, record_id, extract_at, record ->> r.target_column AS value,
    CASE WHEN rule_type IN ('not_null', 'completeness') THEN value IS NULL
        WHEN rule_type = 'range' THEN value::DOUBLE < (rule_params ->> 'min')::DOUBLE
            OR value::DOUBLE > (rule_params ->> 'max')::DOUBLE
        WHEN rule_type = 'regex' THEN NOT regexp_matches(value, rule_params ->> 'pattern')
    END AS breaks
FROM (
    SELECT *, NULL::TIMESTAMP AS extract_at FROM layer_records
    UNION ALL
    SELECT 'bronze', 'sales_orders', order_id, to_json(t), landed_at FROM sales_orders t
)
JOIN data_quality_rules r
    ON r.target_table = if(layer = 'bronze', '', layer || '_') || table_name
WHERE r.is_active AND (
    rule_type = 'row_count'
    OR rule_type IN ('not_null', 'completeness', 'unique', 'range', 'regex', 'freshness')
    AND json_exists(record, r.target_column)
)
