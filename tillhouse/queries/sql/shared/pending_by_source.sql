-- Per source, the rows after its stored watermark.
SELECT 'src_' || n.table_name AS table_name, max(changed_at) AS high_water_mark,
    count(*) FILTER (changed_at > mark) AS pending_rows,
    count(DISTINCT id) FILTER (changed_at > mark) AS pending_keys,
    max(changed_at) FILTER (changed_at > mark) AS newest_pending
FROM source_names n
LEFT JOIN source_rows r ON r.table_name = n.table_name
LEFT JOIN load_watermarks w ON w.table_name = 'src_' || n.table_name,
LATERAL (SELECT date_trunc('second', coalesce(w.last_watermark, TIMESTAMP '1900-01-01')) AS mark)
GROUP BY n.table_name
