SELECT region_group, territory_name, sum(line_total) AS revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY region_group), 0) AS share_of_region
FROM facts
GROUP BY region_group, territory_name
