WITH figures AS (
    SELECT r.*,
           (SELECT sum(line_total) FROM facts WHERE sales_person_id = r.business_entity_id) AS sold,
           (SELECT count(DISTINCT sales_order_id) FROM facts
               WHERE sales_person_id = r.business_entity_id) AS orders,
           r.sales_quota AS own_quota
    FROM reps r
)
SELECT CASE WHEN grouping(business_entity_id) = 0 THEN 'business_entity_id'
            WHEN grouping(sales_quota) = 0 THEN 'sales_quota'
            WHEN grouping(hire_date) = 0 THEN 'hire_date'
            ELSE 'territory_name'
       END AS attribute_name,
       business_entity_id, sales_quota, hire_date, territory_name, count(*) AS rep_count,
       sum(own_quota) AS quota_total, sum(sold) AS revenue, sum(orders)::BIGINT AS order_count
FROM figures
GROUP BY GROUPING SETS (business_entity_id, sales_quota, hire_date, territory_name)
