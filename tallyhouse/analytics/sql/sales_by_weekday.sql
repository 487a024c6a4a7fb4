SELECT calendar_year, isodow(order_day)::INT AS day_of_week, dayname(order_day) AS day_name,
       dayname(order_day) IN ('Saturday', 'Sunday') AS is_weekend,
       sum(line_total) AS revenue, count(DISTINCT sales_order_id) AS order_count,
       revenue / nullif(sum(revenue) OVER (PARTITION BY calendar_year), 0) AS share_of_year
FROM facts
GROUP BY calendar_year, day_of_week, day_name, is_weekend
