SELECT strftime(order_day, '%Y-%m') AS month_label, sum(line_total) AS revenue,
       sum(gross_margin) AS gross_margin
FROM facts
WHERE calendar_year IN (2013, 2014)
GROUP BY month_label
ORDER BY month_label
