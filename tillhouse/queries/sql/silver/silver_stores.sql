SELECT store_id, upper(trim(store_code, ' ')) AS store_code, trim(store_name, ' ') AS store_name,
    store_type, title_case(city) AS city, region, upper(trim(country, ' ')) AS country,
    manager_name, open_date, is_active, created_at
FROM stores
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY created_at DESC, landed_at DESC) = 1
