WITH cells AS (
    SELECT unnest(['Watercraft', 'Winter Gear']) AS category_name,
           make_date(2013, month_no, 1) AS month_start, month_no,
           CASE WHEN month_no = 8 THEN 15 ELSE 31 END AS last_day_no
    FROM range(2, 9) months(month_no)
)
SELECT c.category_name, month_start,
       sum(line_total) FILTER (WHERE calendar_year = 2013 AND calendar_month = month_no) AS revenue,
       sum(line_total) FILTER (WHERE calendar_year = 2013) AS ytd_revenue,
       sum(line_total) FILTER (WHERE calendar_year = 2012 AND calendar_month = month_no)
           AS pytd_revenue,
       coalesce((coalesce(revenue, 0) - pytd_revenue) / nullif(pytd_revenue, 0), 0)
           AS revenue_growth_pct
FROM cells c
LEFT JOIN facts f
    ON f.category_name = c.category_name AND f.region_group IN ('Boreal', 'Meridian')
    AND f.date_key % 10000 <= month_no * 100 + last_day_no
GROUP BY c.category_name, month_start
