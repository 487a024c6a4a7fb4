SELECT country_name, territory_name, sum(line_total) AS revenue,
       revenue / count(DISTINCT sales_order_id) AS avg_order_value,
       coalesce(sum(gross_margin) / nullif(revenue, 0), 0) AS margin_pct,
       count(DISTINCT (customer_id, version_no)) AS customer_count,
       CASE WHEN revenue = 0 THEN -1
            WHEN 10 * sum(gross_margin) * sign(revenue) >= 3 * abs(revenue) THEN 1
            WHEN 10 * sum(gross_margin) * sign(revenue) >= 2 * abs(revenue) THEN 0
            ELSE -1
       END AS margin_status
FROM versioned_facts
GROUP BY country_name, territory_name
