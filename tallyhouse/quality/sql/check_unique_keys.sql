WITH keys (table_name, id, copies) AS (
    SELECT 'sales_order_detail', sales_order_detail_id, count(*) FROM sales_order_detail GROUP BY 2
    UNION ALL SELECT 'sales_order_header', sales_order_id, count(*) FROM sales_order_header
              GROUP BY 2
    UNION ALL SELECT 'customer_extract', customer_id, count(*) FROM customer_extract
              GROUP BY 2, extract_ts
    UNION ALL SELECT 'person_extract', business_entity_id, count(*) FROM person_extract
              GROUP BY 2, extract_ts
    UNION ALL SELECT 'web_order_changes', change_seq, count(*) FROM web_order_changes GROUP BY 2
    UNION ALL SELECT 'sales_person', business_entity_id, count(*) FROM sales_person GROUP BY 2
    UNION ALL SELECT 'product', product_id, count(*) FROM product GROUP BY 2
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS key_count,
       count(*) FILTER (WHERE copies > 1) AS repeated_keys, coalesce(max(copies), 0) AS max_copies,
       min(id) FILTER (WHERE copies > 1) AS first_repeated_id, max_copies <= 1 AS passed
FROM unnest(['sales_order_detail', 'sales_order_header', 'customer_extract', 'person_extract',
             'web_order_changes', 'sales_person', 'product']) tables(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
