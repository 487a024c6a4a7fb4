SELECT request_name, date_key AS order_date_key, product_id, count(*) AS line_count,
       sum(line_total) AS revenue, sum(order_qty)::BIGINT AS units_sold,
       sum(gross_margin) AS gross_margin
FROM (
    SELECT 'day' AS request_name, * FROM facts WHERE date_key = 20120229
    UNION ALL
    SELECT 'period_product', * FROM facts
    WHERE date_key BETWEEN 20131216 AND 20140115 AND subcategory_name = 'Dry Bags'
    UNION ALL
    SELECT 'product', * FROM facts WHERE subcategory_name = 'Spares'
)
GROUP BY request_name, date_key, product_id
