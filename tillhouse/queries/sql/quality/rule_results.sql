SELECT *, total_records - passed_records AS failed_records,
    coalesce(rounded_ratio(100 * passed_records, total_records, 0.0001), 0) AS pass_rate_pct,
    CASE WHEN pass_rate_pct >= coalesce(threshold_pct, 100) THEN 'PASS'
        WHEN severity = 'CRITICAL' THEN 'FAIL' ELSE 'WARNING' END AS status
FROM (
    SELECT rule_id, rule_name, target_table, target_column, rule_type, threshold_pct, severity,
        layer, table_name, extract_at,
        if(rule_type IN ('range', 'regex'), count(value), count(*)) AS total_records,
        CASE rule_type
            WHEN 'unique' THEN count(DISTINCT [value])
            WHEN 'row_count' THEN
                if(count(*) >= coalesce((rule_params ->> 'min_rows')::INT, 1), count(*), 0)
            WHEN 'freshness' THEN if(
                coalesce(extract_at::DATE, DATE '2025-07-01') - max(try_cast(value AS DATE))
                    <= coalesce((rule_params ->> 'max_age_days')::INT, 1),
                count(*), 0)
            ELSE total_records - count(*) FILTER (breaks)
        END AS passed_records
    FROM rule_findings
    GROUP BY rule_id, rule_name, target_table, target_column, rule_type, rule_params, threshold_pct,
        severity, layer, table_name, extract_at
)
