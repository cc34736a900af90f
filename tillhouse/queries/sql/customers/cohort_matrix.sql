SELECT cohort_label, order_period_months, cohort_size, retention_rate,
    CASE WHEN retention_rate >= 80 THEN '80+' WHEN retention_rate >= 60 THEN '60-79'
        WHEN retention_rate >= 40 THEN '40-59' WHEN retention_rate >= 20 THEN '20-39'
        WHEN retention_rate < 20 THEN '0-19' ELSE 'none' END AS band
FROM (
    SELECT *
    FROM (SELECT DISTINCT cohort_label, cohort_size FROM gold_cohort_analysis),
        (SELECT DISTINCT order_period_months FROM gold_cohort_analysis)
)
LEFT JOIN gold_cohort_analysis USING (cohort_label, cohort_size, order_period_months)
