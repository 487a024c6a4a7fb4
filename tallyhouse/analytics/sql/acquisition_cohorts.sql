WITH cohorts AS (
    SELECT customer_id, min(calendar_year) AS cohort_year,
           count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM facts
    GROUP BY customer_id
)
SELECT cohort_year, calendar_year, count(DISTINCT customer_id) AS customers,
       sum(line_total) AS revenue, customers / cohort_size AS active_share
FROM facts JOIN cohorts USING (customer_id)
GROUP BY cohort_year, calendar_year, cohort_size
