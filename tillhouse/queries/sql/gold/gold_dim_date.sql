SELECT d::DATE AS calendar_date, strftime(d, '%Y%m%d')::INT AS date_key, year(d) AS year,
    quarter(d) AS quarter, month(d) AS month, strftime(d, '%B') AS month_name,
    strftime(d, '%b') AS month_name_short, week(d) AS week_of_year, day(d) AS day_of_month,
    dayofweek(d) + 1 AS day_of_week, strftime(d, '%A') AS day_name,
    strftime(d, '%a') AS day_name_short, isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday,
    year(d) AS fiscal_year, quarter(d) AS fiscal_quarter,
    'FY' || year(d) || 'Q' || quarter(d) AS fiscal_period, strftime(d, '%Y-%m') AS year_month,
    year(d) || '-Q' || quarter(d) AS year_quarter, d = last_day(d) AS is_month_end,
    strftime(d, '%Y-%m-%d') IN (
        '2024-01-01', '2024-03-25', '2024-05-01', '2024-08-15', '2024-10-28', '2024-12-25',
        '2024-12-26', '2025-01-01', '2025-03-25', '2025-05-01'
    ) AS is_holiday,
    strftime(d, '%Y-%m') = '2025-07' AS is_current_month, year(d) = 2025 AS is_current_year
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(d)
