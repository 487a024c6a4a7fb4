WITH sold AS (
    SELECT date_trunc('month', order_day) AS month_start, sum(line_total) AS revenue
    FROM facts
    GROUP BY month_start
)
SELECT strftime(shown, '%Y-%m') AS month_label, this.revenue, prior.revenue AS prior_revenue,
       (coalesce(this.revenue, 0) - prior.revenue) / nullif(prior.revenue, 0) AS revenue_growth_pct
FROM generate_series(DATE '2013-01-01', DATE '2014-12-01', INTERVAL 1 MONTH) months(shown)
LEFT JOIN sold this ON this.month_start = shown
LEFT JOIN sold prior ON prior.month_start = shown - INTERVAL 1 YEAR
ORDER BY month_label
