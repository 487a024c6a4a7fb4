SELECT customer_name, customer_country_name AS country_name, sum(line_total) AS revenue,
       count(DISTINCT sales_order_id) AS order_count,
       coalesce(sum(gross_margin) / nullif(revenue, 0), 0) AS margin_pct
FROM versioned_facts
GROUP BY customer_name, customer_country_name
ORDER BY revenue DESC, customer_name, customer_country_name NULLS FIRST
LIMIT 20
