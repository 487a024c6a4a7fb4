SELECT d.sales_order_detail_id, d.sales_order_id, d.product_id, h.customer_id, h.order_date,
       d.line_total,
       CASE WHEN h.sales_order_id IS NULL THEN 'no_header'
            WHEN year(h.order_date) NOT BETWEEN 2010 AND 2030 THEN 'outside_calendar'
            WHEN h.customer_id NOT IN (SELECT customer_id FROM customer_extract) THEN 'no_customer'
            ELSE 'no_product'
       END AS drop_reason
FROM sales_order_detail d
LEFT JOIN sales_order_header h ON h.sales_order_id = d.sales_order_id
WHERE d.sales_order_detail_id NOT IN (SELECT sales_order_detail_id FROM facts)
