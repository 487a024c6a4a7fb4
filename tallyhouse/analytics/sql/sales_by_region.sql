SELECT region_group, country_name, territory_name, sum(line_total) AS revenue,
       sum(order_qty)::BIGINT AS units_sold, sum(gross_margin) AS gross_margin,
       count(*) AS line_count
FROM facts
GROUP BY region_group, country_name, territory_name
