WITH order_columns AS (
    SELECT unnest(['order_date', 'order_status', 'customer_id', 'sub_total', 'tax_amt', 'freight'])
),
required (table_name, column_name) AS (
    SELECT unnest(['sales_order_header', 'web_order_changes']), * FROM order_columns
    UNION ALL
    SELECT 'sales_order_detail', unnest(['sales_order_id', 'product_id', 'order_qty', 'line_total'])
    UNION ALL
    VALUES ('customer_extract', 'account_number'), ('person_extract', 'first_name'),
           ('person_extract', 'last_name'), ('product', 'product_name')
),
rules (table_name, column_name, length_limit) AS (
    SELECT *, NULL FROM required
    UNION ALL
    VALUES ('sales_order_header', 'order_comment', 128),
           ('web_order_changes', 'order_comment', 128),
           ('sales_order_detail', 'carrier_tracking_number', 25),
           ('customer_extract', 'account_number', 15),
           ('person_extract', 'first_name', 50),
           ('person_extract', 'last_name', 50),
           ('product', 'product_name', 50)
),
checked AS (
    SELECT 'sales_order_header' AS table_name, * FROM sales_order_header
    UNION ALL BY NAME SELECT 'sales_order_detail' AS table_name, * FROM sales_order_detail
    UNION ALL BY NAME SELECT 'customer_extract' AS table_name, * FROM customer_extract
    UNION ALL BY NAME SELECT 'person_extract' AS table_name, * FROM person_extract
    UNION ALL BY NAME SELECT 'product' AS table_name, * FROM product
    UNION ALL BY NAME SELECT 'web_order_changes' AS table_name, * FROM web_order_changes
                      WHERE change_op <> 'D'
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM checked)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (* EXCLUDE (table_name)))
)
SELECT r.table_name, r.column_name, if(length_limit IS NULL, 'required', 'length') AS rule_name,
       count(c.column_name) AS checked_rows,
       count(c.column_name) FILTER (
           WHERE if(length_limit IS NULL, content IS NULL, length(content) > length_limit)
       ) AS violations,
       max(length(content)) FILTER (WHERE length_limit IS NOT NULL)::INT AS max_length
FROM rules r
LEFT JOIN cells c ON c.table_name = r.table_name AND c.column_name = r.column_name
GROUP BY r.table_name, r.column_name, rule_name
