SELECT (3 - bit_count(grouping(category_name, subcategory_name, product_name)))::INT AS level_no,
       category_name, subcategory_name, product_name, sum(line_total) AS revenue,
       sum(order_qty)::BIGINT AS units_sold, sum(f.gross_margin) AS gross_margin,
       sum(f.gross_margin) / nullif(revenue, 0) AS margin_pct,
       count(DISTINCT sales_order_id) AS order_count
FROM facts f
GROUP BY ROLLUP (category_name, subcategory_name, product_name)
HAVING count(*) > 0
