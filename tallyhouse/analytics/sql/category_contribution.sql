SELECT category_name, sum(line_total) AS revenue,
       revenue / (SELECT nullif(sum(line_total), 0) FROM facts) AS pct_of_total
FROM facts
GROUP BY category_name
ORDER BY revenue DESC
