SELECT date_trunc('hour', commit_ts) AS hour_start,
       coalesce(t.region_group, 'Unknown') AS region_group,
       count(*) AS insert_count, sum(sub_total) AS revenue,
       count(*) FILTER (WHERE arrival_ts > commit_ts + INTERVAL 1 HOUR) AS late_count
FROM screened_changes c
LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
WHERE reject_reason IS NULL AND change_op = 'I'
GROUP BY 1, 2
