SELECT product_name, category_name, sum(line_total) AS revenue, sum(order_qty)::BIGINT AS units_sold
FROM facts
GROUP BY product_name, category_name
ORDER BY revenue DESC, product_name, category_name NULLS FIRST
LIMIT 10
