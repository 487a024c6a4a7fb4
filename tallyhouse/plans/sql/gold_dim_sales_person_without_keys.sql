SELECT business_entity_id, sales_quota, bonus, commission_pct::DECIMAL(10, 4) AS commission_pct,
       hire_date, territory_id, territory_name
FROM reps
