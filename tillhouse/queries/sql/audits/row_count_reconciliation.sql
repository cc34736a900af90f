SELECT table_name, count(id) AS bronze_rows, count(id) - count(DISTINCT whole_row) AS copy_rows,
    count(DISTINCT whole_row) - count(DISTINCT id) AS superseded_rows,
    count(*) FILTER (is_latest AND NOT is_valid) AS rejected_rows,
    count(*) FILTER (is_latest AND is_valid) AS silver_rows
FROM source_names
LEFT JOIN (
    SELECT *, row_number()
        OVER (PARTITION BY table_name, id ORDER BY changed_at DESC, landed_at DESC) = 1 AS is_latest
    FROM source_rows
) USING (table_name)
GROUP BY table_name
