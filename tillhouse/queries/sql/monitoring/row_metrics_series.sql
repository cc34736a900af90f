SELECT metric_id, job_name, metric_name, metric_value, recorded_at,
    row_number() OVER (PARTITION BY metric_name ORDER BY recorded_at, metric_id) AS point_no
FROM job_metrics
WHERE contains(metric_name, 'rows') AND recorded_at > TIMESTAMP '2025-06-24'
