SELECT c.sales_order_id,
       CASE WHEN c.sales_order_id IN (SELECT sales_order_id FROM sales_order_header)
            THEN CASE WHEN c.change_op = 'D' THEN 'deleted' ELSE 'updated' END
            ELSE CASE WHEN c.change_op = 'D' THEN 'ignored' ELSE 'inserted' END
       END AS merge_action,
       c.change_seq, c.valid_changes, kept.order_date, kept.ship_date, kept.order_status,
       kept.customer_id, kept.territory_id, kept.sub_total, kept.tax_amt, kept.freight,
       kept.order_comment
FROM deciding_changes c
LEFT JOIN deciding_changes kept ON kept.change_seq = c.change_seq AND kept.change_op <> 'D'
