WITH copied (table_name, row_count, last_modified) AS (
    SELECT 'sales_order_detail', count(*), max(modified_date) FROM sales_order_detail
    UNION ALL SELECT 'sales_order_header', count(*), max(modified_date) FROM sales_order_header
    UNION ALL SELECT 'sales_person', count(*), max(modified_date) FROM sales_person
    UNION ALL SELECT 'product', count(*), max(modified_date) FROM product
    UNION ALL SELECT 'product_subcategory', count(*), max(modified_date) FROM product_subcategory
    UNION ALL SELECT 'product_category', count(*), max(modified_date) FROM product_category
    UNION ALL SELECT 'sales_territory', count(*), max(modified_date) FROM sales_territory
    UNION ALL SELECT 'country_region', count(*), max(modified_date) FROM country_region
    UNION ALL SELECT 'customer_extract', count(DISTINCT customer_id), max(modified_date)
              FROM customer_extract WHERE extract_ts = (SELECT latest FROM extract_span)
    UNION ALL SELECT 'person_extract', count(DISTINCT business_entity_id), max(modified_date)
              FROM person_extract WHERE extract_ts = (SELECT latest FROM extract_span)
)
SELECT *,
       CASE WHEN row_count > 0 THEN (SELECT latest FROM extract_span) END AS bronze_load_date,
       CASE WHEN row_count > 0 THEN 'oltp' END AS bronze_source
FROM copied
