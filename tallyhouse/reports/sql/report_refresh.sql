SELECT 'region' AS dataset, region_group AS member_name, NULL::VARCHAR AS sub_member_name,
       sum(line_total) AS revenue
FROM facts GROUP BY region_group
UNION ALL SELECT 'country', country_name, NULL, sum(line_total) FROM facts GROUP BY country_name
UNION ALL SELECT 'category', category_name, NULL, sum(line_total) FROM facts GROUP BY category_name
UNION ALL SELECT 'product_mix', category_name, subcategory_name, sum(line_total)
          FROM facts GROUP BY category_name, subcategory_name
