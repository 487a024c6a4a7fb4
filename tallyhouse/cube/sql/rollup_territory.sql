SELECT (3 - bit_count(grouping(region_group, country_name, territory_name)))::INT AS level_no,
       region_group, country_name, territory_name, sum(line_total) AS revenue,
       sum(order_qty)::BIGINT AS units_sold, sum(f.gross_margin) AS gross_margin,
       sum(f.gross_margin) / nullif(revenue, 0) AS margin_pct,
       count(DISTINCT sales_order_id) AS order_count, revenue / order_count AS avg_order_value
FROM facts f
GROUP BY ROLLUP (region_group, country_name, territory_name)
HAVING count(*) > 0
