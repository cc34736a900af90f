SELECT segment, count(*) AS customer_count,
    rounded_ratio(sum(monetary), count(monetary), 0.01) AS avg_monetary,
    rounded_ratio(sum(frequency), count(*), 0.01) AS avg_frequency,
    rounded_ratio(sum(recency_days), count(*), 0.1) AS avg_recency
FROM gold_customer_segments
GROUP BY segment
