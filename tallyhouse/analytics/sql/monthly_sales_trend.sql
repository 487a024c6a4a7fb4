SELECT calendar_year, calendar_month, strftime(order_day, '%Y-%m') AS month_label,
       sum(line_total) AS revenue, sum(gross_margin) AS gross_margin,
       count(DISTINCT sales_order_id) AS order_count,
       count(DISTINCT (customer_id, version_no)) AS customer_count
FROM versioned_facts
GROUP BY calendar_year, calendar_month, month_label
