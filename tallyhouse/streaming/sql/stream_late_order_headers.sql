SELECT d.sales_order_detail_id, d.sales_order_id, d.product_id, d.line_total,
       CASE WHEN h.sales_order_id IS NULL THEN 'waiting'
            WHEN year(h.order_date) NOT BETWEEN 2010 AND 2030 THEN 'outside_calendar'
            WHEN h.customer_id NOT IN (SELECT customer_id FROM customer_extract) THEN 'no_customer'
            WHEN d.product_id NOT IN (SELECT product_id FROM product) THEN 'no_product'
            ELSE 'fact'
       END AS line_state,
       f.date_key AS order_date_key, f.customer_id, f.version_no, f.territory_id,
       f.sales_person_id, f.tax_amt, f.freight, f.gross_margin
FROM sales_order_detail d
LEFT JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN versioned_facts f ON f.sales_order_detail_id = d.sales_order_detail_id
