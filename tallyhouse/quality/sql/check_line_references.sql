WITH checked AS (
    SELECT year(order_date) NOT BETWEEN 2010 AND 2030 AS no_date,
           customer_id NOT IN (SELECT customer_id FROM customer_extract) AS no_customer,
           product_id NOT IN (SELECT product_id FROM product) AS no_product,
           territory_id IS NOT NULL
               AND territory_id NOT IN (SELECT territory_id FROM sales_territory) AS no_territory,
           sales_person_id IS NOT NULL
               AND sales_person_id NOT IN (SELECT business_entity_id FROM sales_person) AS no_rep
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id)
)
SELECT count(*) AS checked_lines,
       count(*) FILTER (WHERE no_date) AS missing_date,
       count(*) FILTER (WHERE no_customer) AS missing_customer,
       count(*) FILTER (WHERE no_product) AS missing_product,
       count(*) FILTER (WHERE no_territory) AS missing_territory,
       count(*) FILTER (WHERE no_rep) AS missing_rep,
       count(*) FILTER (WHERE no_date OR no_customer OR no_product OR no_territory OR no_rep)
           AS violations
FROM checked
