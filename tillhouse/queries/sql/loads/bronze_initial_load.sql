SELECT n.table_name, count(id) AS rows_written, count(DISTINCT id) AS key_count,
    max(changed_at) AS max_change_time, TIMESTAMP '2025-07-01' AS last_watermark,
    if(count(id) > 0, 'SUCCESS', 'SKIPPED') AS status
FROM source_names n
LEFT JOIN source_rows r ON r.table_name = n.table_name AND changed_at > TIMESTAMP '1900-01-01'
GROUP BY n.table_name
