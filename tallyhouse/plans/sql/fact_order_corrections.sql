WITH corrected_headers AS (
    SELECT c.*, h.sales_person_id, h.rowguid, h.modified_date
    FROM deciding_changes c
    LEFT JOIN sales_order_header h ON h.sales_order_id = c.sales_order_id
    WHERE c.change_op <> 'D'
),
corrected AS (
    WITH sales_order_header AS (SELECT * FROM corrected_headers)
    SELECT * FROM ({warehouse_tables} SELECT * FROM versioned_facts)
)
SELECT d.sales_order_detail_id, d.sales_order_id, c.change_seq,
       CASE WHEN b.sales_order_id IS NULL THEN 'inserted'
            WHEN a.sales_order_id IS NULL THEN 'deleted'
            WHEN (a.date_key, a.customer_id, a.version_no, a.territory_id, a.tax_amt, a.freight)
               = (b.date_key, b.customer_id, b.version_no, b.territory_id, b.tax_amt, b.freight)
                THEN 'unchanged'
            ELSE 'updated'
       END AS fact_action,
       a.date_key AS order_date_key, a.customer_id, a.version_no, a.territory_id,
       a.sales_person_id, a.line_total, a.tax_amt, a.freight, a.gross_margin
FROM sales_order_detail d
JOIN deciding_changes c ON c.sales_order_id = d.sales_order_id
LEFT JOIN versioned_facts b ON b.sales_order_detail_id = d.sales_order_detail_id
LEFT JOIN corrected a ON a.sales_order_detail_id = d.sales_order_detail_id
WHERE coalesce(a.sales_order_id, b.sales_order_id) IS NOT NULL
