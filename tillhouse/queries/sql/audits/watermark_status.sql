SELECT table_name, coalesce(w.last_watermark, TIMESTAMP '1900-01-01') AS last_watermark,
    last_run_at, if(w.table_name IS NULL, 0, rows_extracted) AS rows_extracted,
    if(w.table_name IS NULL, 'Never Run', status) AS status, high_water_mark, pending_rows,
    pending_keys
FROM load_watermarks w
FULL JOIN pending_by_source USING (table_name)
