WITH volume AS (
    SELECT (SELECT count(*) FROM allocated_lines) AS silver_rows,
           (SELECT count(*) FROM sales_order_detail)
           + (SELECT count(DISTINCT customer_id) FROM customer_extract
              WHERE extract_ts = (SELECT latest FROM extract_span)) AS bronze_rows
),
stored (table_name, row_count, active_rows, control_total) AS (
    SELECT 'sales_order', count(*), count(*), sum(allocated_tax_amt + allocated_freight)
    FROM allocated_lines
    UNION ALL SELECT 'product', count(*), count(*), sum(standard_cost) FROM product
    UNION ALL SELECT 'territory', count(*), count(*), sum(sales_ytd) FROM sales_territory
    UNION ALL SELECT 'sales_person', count(*), count(*), sum(sales_quota) FROM sales_person
    UNION ALL SELECT 'customer', count(*), count(*) FILTER (WHERE is_active), NULL
              FROM customer_versions
)
SELECT *,
       (SELECT CASE WHEN silver_rows > 0 AND silver_rows <= 2 * bronze_rows THEN 'PASS'
           ELSE 'INVESTIGATE' END
        FROM volume) AS dq_status
FROM stored
