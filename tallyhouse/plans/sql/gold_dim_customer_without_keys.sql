SELECT customer_id, version_no, account_number, person_type, customer_name, email_promotion,
       territory_id, territory_name, country_region_code, country_name, valid_from, valid_to,
       is_active AS is_current
FROM customer_versions
