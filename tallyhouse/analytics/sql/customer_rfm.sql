SELECT s.customer_id, v.customer_name, v.country_name, s.* EXCLUDE (customer_id),
       CASE WHEN least(r_score, f_score) >= 4 THEN 'Champions'
            WHEN least(r_score, f_score) >= 3 THEN 'Loyal'
            WHEN r_score >= 4 AND m_score <= 2 THEN 'At risk'
            WHEN r_score <= 2 AND m_score >= 4 THEN 'Cannot lose them'
            ELSE 'Standard'
       END AS segment
FROM customer_scores s
JOIN customer_versions v ON v.customer_id = s.customer_id AND v.is_active
