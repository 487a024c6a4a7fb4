SELECT customer_id, version_no, person_id, store_id, territory_id, account_number, person_type,
       title, first_name, middle_name, last_name, suffix, email_promotion, country_region_code,
       country_name, silver_load_date, is_active, valid_from, valid_to
FROM customer_versions
