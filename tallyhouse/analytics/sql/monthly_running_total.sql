SELECT 2013 AS calendar_year, month_no::INT AS calendar_month,
       (SELECT sum(line_total) FROM facts f
           WHERE f.calendar_year = 2013 AND f.calendar_month = month_no) AS revenue,
       (SELECT sum(line_total) FROM facts f
           WHERE f.calendar_year = 2013 AND f.calendar_month <= month_no) AS ytd_revenue
FROM range(1, 13) months(month_no)
