WITH steps (step_no, step_name, rows_added) AS (
    SELECT 0, 'clear', 0
    UNION ALL SELECT 1, 'dim_date', 0
    UNION ALL SELECT 2, 'dim_territory', count(*) FROM territories
    UNION ALL SELECT 3, 'dim_sales_person', count(*) FROM reps
    UNION ALL SELECT 4, 'dim_product', count(*) FROM products
    UNION ALL SELECT 5, 'dim_customer', count(*) FROM customer_versions
    UNION ALL SELECT 6, 'fact_sales', count(*) FROM versioned_facts
)
SELECT *,
       (DATE '2031-01-01' - DATE '2010-01-01' + sum(rows_added) OVER (ORDER BY step_no))::BIGINT
           AS star_rows
FROM steps
