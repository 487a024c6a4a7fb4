SELECT calendar_year, category_name, region_group, sum(line_total) AS revenue,
       sum(standard_cost * order_qty) AS total_cost, revenue - total_cost AS gross_margin,
       coalesce((revenue - total_cost) / nullif(revenue, 0), 0) AS gross_margin_pct,
       count(DISTINCT sales_order_id) AS order_count, revenue / order_count AS avg_order_value,
       count(DISTINCT (customer_id, version_no)) AS customer_count,
       revenue / customer_count AS revenue_per_customer, sum(order_qty)::BIGINT AS units_sold,
       coalesce((revenue - total_cost) / nullif(units_sold, 0), 0) AS margin_per_unit
FROM versioned_facts
GROUP BY calendar_year, category_name, region_group
