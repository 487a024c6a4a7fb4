SELECT r.business_entity_id, r.territory_name, r.sales_quota,
       coalesce(sum(line_total) FILTER (WHERE calendar_year = 2014), 0) AS revenue_ytd,
       sum(line_total) AS revenue_all, count(DISTINCT sales_order_id) AS order_count,
       sum(gross_margin) / nullif(revenue_all, 0) AS margin_pct
FROM reps r
LEFT JOIN facts f ON f.sales_person_id = r.business_entity_id
WHERE r.business_entity_id <> -1
GROUP BY r.business_entity_id, r.territory_name, r.sales_quota
