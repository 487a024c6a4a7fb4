WITH figures AS (
    SELECT *,
           (SELECT coalesce(sum(line_total), 0) FROM facts
               WHERE sales_person_id = business_entity_id) AS sold
    FROM reps
)
SELECT (2 - grouping(territory_name) - grouping(business_entity_id))::INT AS level_no,
       territory_name, business_entity_id, sum(sold) AS revenue, sum(sales_quota) AS quota_goal,
       CASE WHEN quota_goal IS NULL THEN NULL
            WHEN revenue >= quota_goal THEN 1
            WHEN 10 * revenue >= 9 * quota_goal THEN 0
            ELSE -1
       END AS kpi_status
FROM figures
GROUP BY ROLLUP (territory_name, business_entity_id)
