SELECT h.sales_order_id, count(l.sales_order_detail_id) AS line_count,
       (h.tax_amt - coalesce(sum(l.allocated_tax_amt), 0))::DECIMAL(19, 4) AS tax_gap,
       (h.freight - coalesce(sum(l.allocated_freight), 0))::DECIMAL(19, 4) AS freight_gap,
       CASE WHEN count(l.sales_order_detail_id) = 0 THEN 'no_lines'
            WHEN sum(l.line_total) = 0 THEN 'zero_total'
            ELSE 'rounding'
       END AS gap_cause
FROM sales_order_header h
LEFT JOIN allocated_lines l ON l.sales_order_id = h.sales_order_id
GROUP BY h.sales_order_id, h.tax_amt, h.freight
HAVING tax_gap <> 0 OR freight_gap <> 0
