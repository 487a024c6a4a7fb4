SELECT calendar_year, product_name, sum(line_total) AS revenue,
       rank() OVER (PARTITION BY calendar_year ORDER BY revenue DESC)::INT AS revenue_rank,
       CASE WHEN revenue_rank <= 10 THEN 'Top 10' ELSE 'Other' END AS top_flag
FROM facts
GROUP BY calendar_year, product_name
