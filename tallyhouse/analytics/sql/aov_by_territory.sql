SELECT territory_name, region_group, count(DISTINCT sales_order_id) AS order_count,
       sum(line_total) AS revenue, revenue / order_count AS avg_order_value
FROM facts
GROUP BY territory_name, region_group
ORDER BY avg_order_value DESC
