SELECT customer_id, recency_days, frequency, monetary,
    1 + (recency_days <= 30)::INT + (recency_days <= 60)::INT + (recency_days <= 90)::INT
        AS r_score,
    1 + (frequency >= 5)::INT + (frequency >= 3)::INT + (frequency >= 2)::INT AS f_score,
    coalesce(1 + (monetary >= 2000)::INT + (monetary >= 1000)::INT + (monetary >= 300)::INT, 1)
        AS m_score,
    100 * r_score + 10 * f_score + m_score AS rfm_score,
    CASE WHEN least(r_score, f_score, m_score) >= 3 THEN 'Champions'
        WHEN r_score >= 3 THEN if(f_score >= 2, 'Loyal Customers', 'Promising')
        WHEN r_score = 2 AND f_score >= 2 THEN 'At Risk'
        ELSE 'Need Attention' END AS segment
FROM buyer_totals
