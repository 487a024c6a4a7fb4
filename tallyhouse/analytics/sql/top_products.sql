SELECT category_name, subcategory_name, product_name, sum(line_total) AS revenue,
       sum(order_qty)::BIGINT AS units_sold, sum(gross_margin) AS gross_margin
FROM facts
GROUP BY category_name, subcategory_name, product_name
ORDER BY revenue DESC, category_name NULLS FIRST, subcategory_name NULLS FIRST, product_name
LIMIT 100
