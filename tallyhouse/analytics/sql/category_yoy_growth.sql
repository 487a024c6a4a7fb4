WITH years AS (
    SELECT category_name, calendar_year, sum(line_total) AS revenue
    FROM facts
    GROUP BY category_name, calendar_year
)
SELECT this.*, prior.revenue AS prior_revenue,
       (this.revenue - prior.revenue) / nullif(prior.revenue, 0) AS growth_pct
FROM years this
LEFT JOIN years prior
    ON prior.category_name = this.category_name AND prior.calendar_year = this.calendar_year - 1
ORDER BY this.category_name NULLS FIRST, this.calendar_year
