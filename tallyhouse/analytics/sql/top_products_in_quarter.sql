SELECT product_name, sum(line_total) AS revenue
FROM facts
WHERE calendar_year = 2013 AND calendar_quarter = 2
GROUP BY product_name
ORDER BY revenue DESC, product_name
LIMIT 5
