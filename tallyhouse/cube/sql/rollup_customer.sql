SELECT (3 - bit_count(grouping(customer_country_name, customer_territory_name, customer_name)))::INT
       AS level_no,
       customer_country_name AS country_name, customer_territory_name AS territory_name,
       customer_name,
       sum(line_total) AS revenue, sum(order_qty)::BIGINT AS units_sold,
       sum(f.gross_margin) AS gross_margin,
       sum(f.gross_margin) / nullif(revenue, 0) AS margin_pct,
       count(DISTINCT sales_order_id) AS order_count
FROM versioned_facts f
GROUP BY ROLLUP (customer_country_name, customer_territory_name, customer_name)
HAVING count(*) > 0
