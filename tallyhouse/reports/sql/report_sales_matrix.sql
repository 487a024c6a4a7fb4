SELECT (3 - bit_count(grouping(territory_name, country_name, sales_person_id)))::INT AS level_no,
       territory_name, country_name, sales_person_id, sum(line_total) AS revenue,
       coalesce(sum(gross_margin) / nullif(revenue, 0), 0) AS margin_pct,
       count(DISTINCT sales_order_id) AS order_count
FROM facts
GROUP BY ROLLUP (territory_name, country_name, sales_person_id)
HAVING count(*) > 0
