SELECT business_entity_id, territory_name, sales_quota, revenue,
       revenue / nullif(sales_quota, 0) AS attainment_pct
FROM reps
LEFT JOIN (SELECT sales_person_id, sum(line_total) AS revenue FROM facts GROUP BY sales_person_id)
    ON sales_person_id = business_entity_id
WHERE business_entity_id <> -1
ORDER BY revenue DESC NULLS LAST
