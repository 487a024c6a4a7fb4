SELECT calendar_year, category_name,
       calendar_year IN (SELECT calendar_year FROM facts WHERE modified_date >= '2014-01-01')
           AS was_reprocessed,
       sum(line_total) FILTER (WHERE modified_date < '2014-01-01') AS revenue_before,
       sum(line_total) AS revenue, sum(standard_cost * order_qty) AS total_cost,
       sum(gross_margin) AS gross_margin, sum(order_qty)::BIGINT AS units_sold,
       count(*) AS line_count, count(DISTINCT sales_order_id) AS order_count
FROM facts
GROUP BY calendar_year, category_name
