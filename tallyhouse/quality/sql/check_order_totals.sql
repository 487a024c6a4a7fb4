SELECT h.sales_order_id, count(d.sales_order_detail_id) > 0 AS has_lines,
       h.sub_total - coalesce(sum(d.line_total), 0) AS sub_total_gap,
       (h.total_due - (h.sub_total + h.tax_amt + h.freight))::DECIMAL(38, 4) AS total_due_gap
FROM sales_order_header h
LEFT JOIN sales_order_detail d ON d.sales_order_id = h.sales_order_id
GROUP BY h.sales_order_id, h.sub_total, h.tax_amt, h.freight, h.total_due
HAVING sub_total_gap <> 0 OR total_due_gap <> 0
