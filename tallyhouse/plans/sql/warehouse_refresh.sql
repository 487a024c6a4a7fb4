WITH runs AS (
    SELECT 1 AS run_no, earliest AS load_time, earliest FROM extract_span
    UNION ALL
    SELECT 2, latest, earliest FROM extract_span
),
loads AS (
    SELECT run_no, 'Bronze_Load' AS package_name,
           (SELECT count(DISTINCT customer_id) FROM customer_extract WHERE extract_ts = load_time)
           + (SELECT count(DISTINCT business_entity_id) FROM person_extract
               WHERE extract_ts = load_time)
           + (SELECT count(*) FROM sales_order_detail) + (SELECT count(*) FROM sales_order_header)
           + (SELECT count(*) FROM sales_person) + (SELECT count(*) FROM product)
           + (SELECT count(*) FROM product_subcategory) + (SELECT count(*) FROM product_category)
           + (SELECT count(*) FROM sales_territory) + (SELECT count(*) FROM country_region)
               AS rows_processed
    FROM runs
    UNION ALL
    SELECT run_no, 'Silver_Transform', (SELECT count(*) FROM allocated_lines) FROM runs
    UNION ALL
    SELECT run_no, 'Gold_Load',
           (SELECT count(*) FROM facts WHERE customer_id IN
               (SELECT customer_id FROM customer_extract WHERE extract_ts IN (earliest, load_time)))
    FROM runs
)
SELECT run_no, package_name, 'Success' AS status, rows_processed, NULL::VARCHAR AS error_message
FROM loads
