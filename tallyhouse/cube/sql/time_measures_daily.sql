WITH daily AS (
    SELECT region_group, order_day, sum(line_total) AS sold FROM facts
    GROUP BY region_group, order_day
),
cells AS (
    SELECT region_group,
           unnest((SELECT generate_series(make_date(min(calendar_year), 1, 1),
                                          make_date(max(calendar_year), 12, 31), INTERVAL 1 DAY)
                   FROM facts))::DATE AS full_date
    FROM (SELECT DISTINCT region_group FROM daily)
)
SELECT c.region_group, full_date,
       sum(sold) FILTER (WHERE order_day = full_date) AS revenue,
       sum(sold) FILTER (WHERE year(order_day) = year(full_date) AND order_day <= full_date)
           AS ytd_revenue,
       sum(sold) FILTER (WHERE order_day = full_date - INTERVAL 1 YEAR) AS pytd_revenue,
       coalesce((coalesce(revenue, 0) - pytd_revenue) / nullif(pytd_revenue, 0), 0)
           AS revenue_growth_pct
FROM cells c
JOIN daily d ON d.region_group = c.region_group
GROUP BY c.region_group, full_date
