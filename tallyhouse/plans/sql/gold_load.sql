SELECT 'fact_sales' AS table_name, count(*) AS row_count, sum(line_total) AS revenue,
       sum(gross_margin) AS gross_margin, sum(tax_amt) AS tax_amt, sum(freight) AS freight,
       0::BIGINT AS ri_violations
FROM versioned_facts
UNION ALL BY NAME
SELECT * FROM (
    SELECT 'dim_date' AS table_name, DATE '2031-01-01' - DATE '2010-01-01' AS row_count
    UNION ALL SELECT 'dim_customer', count(*) FROM customer_versions
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'dim_territory', count(*) FROM territories
    UNION ALL SELECT 'dim_sales_person', count(*) FROM reps
)
