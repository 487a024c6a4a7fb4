SELECT category_name, subcategory_name, sum(line_total) AS revenue,
       sum(f.gross_margin) AS gross_margin,
       sum(f.gross_margin) / nullif(revenue, 0) AS margin_pct
FROM facts f
GROUP BY category_name, subcategory_name
ORDER BY sum(f.gross_margin) DESC
