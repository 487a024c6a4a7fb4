SELECT customer_id, version_no, account_number, territory_id, first_name, last_name,
       email_promotion, country_region_code, is_active, valid_from, valid_to
FROM customer_versions
