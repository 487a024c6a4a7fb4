SELECT calendar_year, f.customer_country_name AS country_then, today.country_name AS country_now,
       sum(line_total) AS revenue, count(DISTINCT sales_order_id) AS order_count,
       count(DISTINCT f.customer_id) AS customers
FROM versioned_facts f
JOIN customer_versions today ON today.customer_id = f.customer_id AND today.is_active
GROUP BY calendar_year, country_then, country_now
