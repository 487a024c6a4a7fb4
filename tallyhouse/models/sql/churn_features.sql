WITH years AS (
    SELECT customer_id, calendar_year, make_date(calendar_year, 12, 31) AS year_end,
           min(order_day) AS first_day, max(order_day) AS last_day,
           count(DISTINCT sales_order_id) AS frequency, sum(line_total) AS monetary
    FROM facts
    GROUP BY customer_id, calendar_year
)
SELECT y.customer_id, y.calendar_year, (y.year_end - y.last_day)::INT AS recency_days,
       y.frequency, y.monetary, (y.year_end - min(other.first_day))::INT AS tenure_days,
       sum(other.frequency) FILTER (WHERE other.calendar_year <= y.calendar_year)::BIGINT
           AS lifetime_orders,
       CASE WHEN y.calendar_year < 2014
            THEN NOT bool_or(other.calendar_year = y.calendar_year + 1)
       END AS churned
FROM years y
JOIN years other ON other.customer_id = y.customer_id
GROUP BY y.customer_id, y.calendar_year, y.year_end, y.last_day, y.frequency, y.monetary
