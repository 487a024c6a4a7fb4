SELECT category_name, subcategory_name, product_name,
       CAST(sum(line_total) AS decimal(38, 4)) AS revenue,
       sum(order_qty) AS units_sold,
       CAST(sum(gross_margin) AS decimal(38, 4)) AS gross_margin
FROM (SELECT product_key, sum(line_total) AS line_total, sum(order_qty) AS order_qty,
             sum(gross_margin) AS gross_margin
      FROM {database}.fact_sales
      GROUP BY product_key)
JOIN {database}.dim_product USING (product_key)
GROUP BY category_name, subcategory_name, product_name
ORDER BY revenue DESC, category_name, subcategory_name, product_name
LIMIT 100
