SELECT table_name, landed_at, high_water_mark, count(*) AS rows_landed,
    count(*) FILTER (changed_at <= high_water_mark) AS rows_behind,
    count(DISTINCT (id, changed_at)) FILTER (changed_at <= high_water_mark AND is_debut)
        AS versions_missed
FROM (
    SELECT *,
        landed_at = min(landed_at) OVER (PARTITION BY table_name, id, changed_at) AS is_debut,
        greatest(TIMESTAMP '1900-01-01', max(changed_at) OVER (
            PARTITION BY table_name ORDER BY landed_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        )) AS high_water_mark
    FROM source_rows
)
GROUP BY ALL
