-- Bronze orders after the June and July loads, without the columns whose values are free.
SELECT *, 'dbo.sales_orders' AS _source_table, year(_extracted_at)::INT AS _year,
    month(_extracted_at)::INT AS _month
FROM (
    SELECT *, TIMESTAMP '2025-06-01' AS _extracted_at
    FROM sales_orders
    WHERE landed_at <= TIMESTAMP '2025-06-01' AND last_modified > TIMESTAMP '1900-01-01'
    UNION ALL
    SELECT *, TIMESTAMP '2025-07-01' FROM sales_orders WHERE last_modified > TIMESTAMP '2025-06-01'
)
