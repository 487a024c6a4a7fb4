WITH cells AS (
    SELECT (4 - bit_count(grouping(calendar_year, calendar_quarter, calendar_month, date_key)))::INT
           AS level_no,
           calendar_year, calendar_quarter, calendar_month, date_key, sum(line_total) AS revenue,
           sum(order_qty)::BIGINT AS units_sold, sum(f.gross_margin) AS gross_margin,
           sum(f.gross_margin) / nullif(revenue, 0) AS margin_pct,
           count(DISTINCT sales_order_id) AS order_count, revenue / order_count AS avg_order_value,
           max(order_day) AS last_day
    FROM facts f
    GROUP BY ROLLUP (calendar_year, calendar_quarter, calendar_month, date_key)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (last_day),
       (SELECT sum(days.revenue) FROM cells days
        WHERE days.level_no = 4 AND days.calendar_year = c.calendar_year
            AND days.last_day <= c.last_day) AS ytd_revenue
FROM cells c
