SELECT *, gross_margin / nullif(revenue, 0) AS margin_pct, 0.3::DOUBLE AS margin_goal,
       CASE WHEN revenue = 0 THEN -1
            WHEN 10 * gross_margin * sign(revenue) >= 3 * abs(revenue) THEN 1
            WHEN 10 * gross_margin * sign(revenue) >= 2 * abs(revenue) THEN 0
            ELSE -1
       END AS kpi_status
FROM (
    SELECT calendar_year, category_name, sum(line_total) AS revenue,
           sum(gross_margin) AS gross_margin
    FROM facts
    GROUP BY calendar_year, category_name
)
