SELECT 'silver_' || replace(table_name, 'sales_order_lines', 'order_lines') AS table_name,
    count(id) AS rows_read, count(*) FILTER (kept) AS rows_written,
    count(*) FILTER (kept) AS rows_after_rerun, max(changed_at) FILTER (kept) AS max_change_time
FROM source_names
LEFT JOIN (
    SELECT *, is_valid AND row_number()
        OVER (PARTITION BY table_name, id ORDER BY changed_at DESC, landed_at DESC) = 1 AS kept
    FROM source_rows
) USING (table_name)
GROUP BY 1
