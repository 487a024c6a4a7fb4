WITH oriented AS (
    SELECT *, 'best_is_low' AS scoring, r_score AS r, f_score AS f, m_score AS m
    FROM customer_scores
    UNION ALL
    SELECT *, 'best_is_high', 6 - r_score, 6 - f_score, 6 - m_score FROM customer_scores
)
SELECT scoring,
       CASE WHEN least(r, f) >= 4 THEN 'Champions'
            WHEN least(r, f) >= 3 THEN 'Loyal'
            WHEN r >= 4 AND m <= 2 THEN 'At risk'
            WHEN r <= 2 AND m >= 4 THEN 'Cannot lose them'
            ELSE 'Standard'
       END AS segment,
       count(*) AS customers, sum(monetary) AS revenue,
       avg(recency_days) AS avg_recency_days, avg(frequency) AS avg_frequency
FROM oriented
GROUP BY scoring, segment
