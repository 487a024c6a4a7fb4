WITH layers (position, layer_name, line_count, revenue) AS (
    SELECT 1, 'source', count(*), coalesce(sum(line_total), 0) FROM sales_order_detail
    UNION ALL SELECT 2, 'bronze', count(*), coalesce(sum(line_total), 0) FROM sales_order_detail
    UNION ALL SELECT 3, 'silver', count(*), coalesce(sum(line_total), 0) FROM allocated_lines
    UNION ALL SELECT 4, 'gold', count(*), coalesce(sum(line_total), 0) FROM facts
)
SELECT layer_name, line_count, revenue,
       coalesce(lag(line_count) OVER (ORDER BY position) - line_count, 0) AS lost_lines,
       coalesce(lag(revenue) OVER (ORDER BY position) - revenue, 0) AS lost_revenue,
       CASE WHEN layer_name = 'gold' THEN line_count > 0 ELSE lost_lines = 0 END AS passed
FROM layers
