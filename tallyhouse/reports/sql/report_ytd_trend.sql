WITH cells AS (
    SELECT year_no::INT AS year_no, unnest(range(1, 13))::INT AS month_no
    FROM (SELECT unnest(generate_series(min(calendar_year), max(calendar_year))) AS year_no
        FROM facts)
)
SELECT year_no AS calendar_year, month_no AS calendar_month,
       (SELECT sum(line_total) FROM facts f
           WHERE f.calendar_year = year_no AND f.calendar_month <= month_no) AS ytd_revenue,
       (SELECT sum(line_total) FROM facts f
           WHERE f.calendar_year = year_no - 1 AND f.calendar_month = month_no) AS pytd_revenue,
       (SELECT sum(line_total) FROM facts f
           WHERE f.calendar_year = year_no - 1 AND f.calendar_month <= month_no)
               AS prior_ytd_revenue
FROM cells
