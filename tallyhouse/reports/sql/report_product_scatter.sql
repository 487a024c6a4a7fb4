SELECT sales_person_id, product_name, sum(order_qty)::BIGINT AS units_sold,
       sum(line_total) AS revenue,
       coalesce(sum(gross_margin) / nullif(revenue, 0), 0) AS margin_pct
FROM facts
GROUP BY product_name, ROLLUP (sales_person_id)
