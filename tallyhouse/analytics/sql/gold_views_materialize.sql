WITH view_rows (view_name, revenue) AS (
    SELECT 'sales_by_region', sum(line_total) FROM facts
    GROUP BY region_group, country_name, territory_name
    UNION ALL
    (SELECT 'top_products', sum(line_total) FROM facts
     GROUP BY category_name, subcategory_name, product_name ORDER BY 2 DESC LIMIT 100)
    UNION ALL
    SELECT 'customer_rfm', monetary FROM customer_figures
    UNION ALL
    SELECT 'sales_rep_performance',
           (SELECT sum(line_total) FROM facts WHERE sales_person_id = business_entity_id)
    FROM sales_person
    UNION ALL
    SELECT 'monthly_sales_trend', sum(line_total) FROM facts GROUP BY calendar_year, calendar_month
)
SELECT v.view_name, count(r.view_name) AS row_count, sum(revenue) AS revenue
FROM unnest(['sales_by_region', 'top_products', 'customer_rfm', 'sales_rep_performance',
             'monthly_sales_trend']) v(view_name)
LEFT JOIN view_rows r ON r.view_name = v.view_name
GROUP BY v.view_name
