SELECT calendar_year,
       count(*) FILTER (WHERE modified_date < TIMESTAMP '2014-01-01') AS rows_before,
       count(*) AS rows_after,
       bool_or(modified_date >= TIMESTAMP '2014-01-01') AS was_replaced,
       sum(line_total) AS revenue, min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM facts
GROUP BY calendar_year
