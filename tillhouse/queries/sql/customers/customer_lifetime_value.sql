SELECT if(grouping(tier) = 1, 'all', 'tier') AS scope, coalesce(tier, 'ALL') AS loyalty_tier,
    count(*) AS total_customers, count(*) FILTER (frequency >= 2) AS repeat_customers,
    rounded_ratio(100 * repeat_customers, count(*), 0.01) AS repeat_purchase_rate,
    rounded_ratio(sum(monetary), count(monetary), 0.01) AS avg_ltv,
    list(monetary ORDER BY monetary NULLS LAST)[(count(monetary) + 1) // 2] AS median_ltv
FROM (
    SELECT b.*, coalesce(loyalty_tier, 'Unknown') AS tier
    FROM buyer_totals b
    LEFT JOIN silver_customers USING (customer_id)
)
GROUP BY ROLLUP (tier)
HAVING count(*) > 0
