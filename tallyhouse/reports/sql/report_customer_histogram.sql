SELECT (floor(floor(monetary) / 500) * 500)::BIGINT AS bucket_start, count(*) AS customers
FROM customer_figures
GROUP BY bucket_start
