SELECT table_name, TIMESTAMP '2025-07-01' AS last_watermark, TIMESTAMP '2025-07-01' AS last_run_at,
    pending_rows AS rows_extracted, if(pending_rows > 0, 'SUCCESS', 'SKIPPED') AS status,
    newest_pending AS max_change_time
FROM pending_by_source
UNION ALL
SELECT table_name, last_watermark, last_run_at, rows_extracted, status, NULL
FROM load_watermarks
ANTI JOIN pending_by_source USING (table_name)
