SELECT count(*) AS names_over_threshold
FROM (SELECT customer_name FROM versioned_facts
    GROUP BY customer_name HAVING sum(line_total) > 10000)
