WITH active AS (SELECT DISTINCT customer_id, calendar_year FROM facts)
SELECT this.calendar_year AS cohort_year, count(*) AS customers,
       count(later.customer_id) AS retained_customers,
       retained_customers / customers AS retention_rate
FROM active this
LEFT JOIN active later
    ON later.customer_id = this.customer_id AND later.calendar_year = this.calendar_year + 1
GROUP BY cohort_year
ORDER BY cohort_year
