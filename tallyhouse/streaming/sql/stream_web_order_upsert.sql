SELECT sales_order_id, change_seq, order_date, ship_date, order_status, customer_id, territory_id,
       sub_total, tax_amt, freight, order_comment
FROM deciding_changes
WHERE change_op <> 'D'
UNION ALL
SELECT sales_order_id, NULL, order_date, ship_date, order_status, customer_id, territory_id,
       sub_total, tax_amt, freight, order_comment
FROM sales_order_header
WHERE online_order_flag AND sales_order_id NOT IN (SELECT sales_order_id FROM deciding_changes)
