SELECT 'gold_dim_date' AS table_name, count(*) AS row_count,
    sum(day_of_month)::DECIMAL(28, 2) AS control_total
FROM gold_dim_date
UNION ALL SELECT 'gold_dim_customer', count(*), sum(age)::BIGINT FROM gold_dim_customer
UNION ALL SELECT 'gold_dim_product', count(*), sum(unit_price) FROM gold_dim_product
UNION ALL SELECT 'gold_dim_store', count(*), NULL FROM gold_dim_store
UNION ALL SELECT 'gold_fact_sales', count(*), sum(line_amount) FROM gold_fact_sales
UNION ALL SELECT 'gold_agg_monthly_kpis', count(*), sum(total_revenue) FROM exact_monthly_kpis
UNION ALL SELECT 'gold_cohort_analysis', count(*), sum(active_customers)::BIGINT
FROM gold_cohort_analysis
UNION ALL SELECT 'gold_customer_segments', count(*), sum(monetary) FROM gold_customer_segments
