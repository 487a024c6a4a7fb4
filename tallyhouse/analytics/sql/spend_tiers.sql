SELECT CASE WHEN monetary >= 100000 THEN 'Platinum'
            WHEN monetary >= 25000 THEN 'Gold'
            WHEN monetary >= 5000 THEN 'Silver'
            ELSE 'Bronze'
       END AS spend_tier,
       count(*) AS customers, sum(monetary) AS tier_revenue
FROM customer_figures
GROUP BY spend_tier
ORDER BY tier_revenue DESC
