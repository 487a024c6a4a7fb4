SELECT ['year_category', 'year', 'category', 'all'][1 + grouping(calendar_year, category_name)]
       AS grain,
       calendar_year, category_name, sum(line_total) AS revenue,
       sum(standard_cost * order_qty) AS total_cost, sum(gross_margin) AS gross_margin,
       sum(order_qty)::BIGINT AS units_sold, count(*) AS line_count,
       CASE WHEN grouping(calendar_year, category_name) = 0 THEN count(DISTINCT sales_order_id) END
           AS order_count
FROM facts
GROUP BY CUBE (calendar_year, category_name)
HAVING count(*) > 0
