SELECT load_time, attribute_name, count(*) AS versions_opened
FROM (
    SELECT v.extract_ts AS load_time,
           unnest(['account_number', 'territory_id', 'first_name', 'last_name', 'email_promotion',
                   'country_region_code']) AS attribute_name,
           unnest([v.account_number IS DISTINCT FROM old.account_number,
                   v.territory_id IS DISTINCT FROM old.territory_id,
                   v.first_name IS DISTINCT FROM old.first_name,
                   v.last_name IS DISTINCT FROM old.last_name,
                   v.email_promotion IS DISTINCT FROM old.email_promotion,
                   v.country_region_code IS DISTINCT FROM old.country_region_code]) AS differs
    FROM customer_versions v
    JOIN customer_versions old ON old.customer_id = v.customer_id
        AND old.version_no = v.version_no - 1
)
WHERE differs
GROUP BY load_time, attribute_name
