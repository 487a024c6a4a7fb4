SELECT calendar_year, calendar_month,
       count(DISTINCT customer_id) FILTER (WHERE date_key // 100 = first_month) AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE date_key // 100 > first_month)
           AS returning_customers
FROM (SELECT *, min(date_key // 100) OVER (PARTITION BY customer_id) AS first_month FROM facts)
GROUP BY calendar_year, calendar_month
