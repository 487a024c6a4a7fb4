WITH all_extracts AS (SELECT * FROM customer_extract),
late AS (
    SELECT list(extract_ts ORDER BY extract_ts)[if(count(*) < 4, 1, 3)] AS extract_ts
    FROM (SELECT DISTINCT extract_ts FROM all_extracts)
),
stored AS (
    WITH customer_extract AS (SELECT * FROM all_extracts ANTI JOIN late USING (extract_ts))
    SELECT * FROM ({warehouse_tables} SELECT * FROM customer_versions)
)
SELECT v.customer_id, v.version_no,
       CASE WHEN s.customer_id IS NULL THEN 'added'
            WHEN s.valid_from = v.valid_from AND s.valid_to = v.valid_to THEN 'kept'
            ELSE 'redated'
       END AS merge_action,
       v.extract_ts AS opened_ts, v.person_id, v.store_id, v.territory_id, v.account_number,
       v.person_type, v.title, v.first_name, v.middle_name, v.last_name, v.suffix,
       v.email_promotion, v.country_region_code, v.country_name, v.silver_load_date, v.is_active,
       v.valid_from, v.valid_to
FROM customer_versions v
LEFT JOIN stored s ON s.customer_id = v.customer_id AND s.extract_ts = v.extract_ts
