SELECT (2 - bit_count(grouping(calendar_year, calendar_quarter)))::INT AS date_level,
       (2 - bit_count(grouping(category_name, subcategory_name)))::INT AS product_level,
       (2 - bit_count(grouping(region_group, country_name)))::INT AS territory_level,
       calendar_year, calendar_quarter, category_name, subcategory_name, region_group, country_name,
       sum(line_total) AS revenue, sum(gross_margin) AS gross_margin,
       count(DISTINCT sales_order_id) AS order_count
FROM facts
GROUP BY ROLLUP (calendar_year, calendar_quarter), ROLLUP (category_name, subcategory_name),
         ROLLUP (region_group, country_name)
HAVING count(*) > 0
