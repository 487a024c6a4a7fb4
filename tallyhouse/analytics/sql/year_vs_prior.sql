SELECT 2014 AS calendar_year,
       sum(line_total) FILTER (WHERE facts.calendar_year = 2014) AS revenue,
       sum(line_total) FILTER (WHERE facts.calendar_year = 2013) AS prior_revenue
FROM facts
