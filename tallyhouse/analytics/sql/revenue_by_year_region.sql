SELECT calendar_year, region_group, sum(line_total) AS revenue
FROM facts
GROUP BY calendar_year, region_group
ORDER BY calendar_year, revenue DESC
