WITH loaded AS (
    SELECT run_no::INT AS run_no, c.*,
           attribute_hash IS DISTINCT FROM
               lag(attribute_hash) OVER (PARTITION BY run_no, customer_id ORDER BY extract_ts) AS opens
    FROM fingerprinted_customers c, extract_span, range(1, 3) runs(run_no)
    WHERE extract_ts = earliest OR run_no = 2 AND extract_ts = latest
),
seen AS (
    SELECT * FROM facts JOIN (SELECT DISTINCT run_no, customer_id FROM loaded) USING (customer_id)
),
runs AS (SELECT unnest([1, 2]) AS run_no),
object_rows (run_no, object_name, revenue) AS (
    SELECT run_no, 'fact_sales', line_total FROM seen
    UNION ALL SELECT run_no, 'dim_date', NULL FROM runs, range(DATE '2031-01-01' - DATE '2010-01-01')
    UNION ALL SELECT run_no, 'dim_customer', NULL FROM loaded WHERE opens
    UNION ALL SELECT run_no, 'dim_product', NULL FROM runs, products
    UNION ALL SELECT run_no, 'dim_territory', NULL FROM runs, territories
    UNION ALL SELECT run_no, 'dim_sales_person', NULL FROM runs, reps
    UNION ALL
    SELECT run_no, 'sales_by_region', sum(line_total) FROM seen
    GROUP BY run_no, region_group, country_name, territory_name
    UNION ALL
    SELECT run_no, 'top_products', sum(line_total) FROM seen
    GROUP BY run_no, category_name, subcategory_name, product_name
    QUALIFY row_number() OVER (PARTITION BY run_no ORDER BY sum(line_total) DESC) <= 100
    UNION ALL SELECT run_no, 'customer_rfm', sum(line_total) FROM seen GROUP BY run_no, customer_id
    UNION ALL
    SELECT run_no, 'sales_rep_performance',
           (SELECT sum(line_total) FROM seen
            WHERE sales_person_id = business_entity_id AND seen.run_no = runs.run_no)
    FROM runs, sales_person
    UNION ALL
    SELECT run_no, 'monthly_sales_trend', sum(line_total) FROM seen
    GROUP BY run_no, calendar_year, calendar_month
)
SELECT runs.run_no, o.object_name, count(r.object_name) AS row_count, sum(revenue) AS revenue
FROM runs
CROSS JOIN unnest(['fact_sales', 'dim_date', 'dim_customer', 'dim_product', 'dim_territory',
                   'dim_sales_person', 'sales_by_region', 'top_products', 'customer_rfm',
                   'sales_rep_performance', 'monthly_sales_trend']) o(object_name)
LEFT JOIN object_rows r ON r.run_no = runs.run_no AND r.object_name = o.object_name
GROUP BY runs.run_no, o.object_name
