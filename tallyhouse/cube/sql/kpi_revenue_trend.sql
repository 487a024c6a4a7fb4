WITH periods AS (
    SELECT grain, date_trunc(grain, order_day)::DATE AS period_start, region_group,
           sum(line_total) AS revenue
    FROM (SELECT *, unnest(['year', 'quarter', 'month']) AS grain FROM facts)
    GROUP BY grain, period_start, region_group
)
SELECT this.*, prior.revenue AS prior_revenue, sign(this.revenue - prior.revenue)::INT AS trend
FROM periods this
LEFT JOIN periods prior
    ON prior.grain = this.grain AND prior.region_group = this.region_group
    AND prior.period_start = this.period_start - INTERVAL 1 YEAR
