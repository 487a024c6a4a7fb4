SELECT category_name, row_number() OVER bars::INT AS bar_no, sum(line_total) AS ytd_revenue,
       sum(ytd_revenue) OVER bars AS running_total
FROM facts
WHERE order_day BETWEEN DATE '2014-01-01' AND DATE '2014-06-30'
GROUP BY category_name
WINDOW bars AS (ORDER BY category_name NULLS FIRST)
