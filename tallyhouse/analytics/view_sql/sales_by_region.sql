SELECT region_group, country_name, territory_name,
       CAST(sum(line_total) AS decimal(38, 4)) AS revenue,
       sum(order_qty) AS units_sold,
       CAST(sum(gross_margin) AS decimal(38, 4)) AS gross_margin,
       sum(line_count) AS line_count
FROM (SELECT territory_key, sum(line_total) AS line_total, sum(order_qty) AS order_qty,
             sum(gross_margin) AS gross_margin, count(*) AS line_count
      FROM {database}.fact_sales
      GROUP BY territory_key)
JOIN {database}.dim_territory USING (territory_key)
GROUP BY region_group, country_name, territory_name
