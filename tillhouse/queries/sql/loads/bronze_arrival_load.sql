SELECT table_name, count(*) FILTER (landed_at <= TIMESTAMP '2025-06-01') AS rows_first,
    count(*) FILTER (landed_at > TIMESTAMP '2025-06-01') AS rows_second,
    count(*) FILTER (landed_at > TIMESTAMP '2025-06-01' AND changed_at <= TIMESTAMP '2025-06-01')
        AS late_rows,
    coalesce(max(landed_at), TIMESTAMP '1900-01-01') AS last_watermark,
    if(rows_second > 0, 'SUCCESS', 'SKIPPED') AS status
FROM source_names
LEFT JOIN source_rows USING (table_name)
GROUP BY table_name
