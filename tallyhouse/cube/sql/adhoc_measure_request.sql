SELECT calendar_year, isodow(order_day) >= 6 AS is_weekend, color, region_group,
       sum(line_total) AS revenue, sum(unit_price * order_qty) AS list_value,
       revenue / nullif(list_value, 0) AS price_realised,
       count(DISTINCT sales_order_id) AS order_count
FROM facts
GROUP BY calendar_year, is_weekend, color, region_group
