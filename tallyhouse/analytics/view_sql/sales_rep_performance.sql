SELECT business_entity_id, territory_name, sales_quota,
       CAST(coalesce(revenue_ytd, 0) AS decimal(38, 4)) AS revenue_ytd,
       CAST(revenue AS decimal(38, 4)) AS revenue_all,
       coalesce(order_count, 0) AS order_count,
       try_divide(double(gross_margin), double(revenue)) AS margin_pct
FROM {database}.dim_sales_person
LEFT JOIN (
    SELECT sales_person_key, sum(revenue) AS revenue, sum(gross_margin) AS gross_margin,
           sum(revenue) FILTER (WHERE calendar_year = year(DATE '{as_of}')) AS revenue_ytd,
           count(*) AS order_count
    FROM (SELECT sales_person_key, calendar_year, sum(line_total) AS revenue,
                 sum(gross_margin) AS gross_margin
          FROM {database}.fact_sales
          WHERE sales_person_id <> -1
          GROUP BY sales_person_key, calendar_year, sales_order_id)
    GROUP BY sales_person_key
) USING (sales_person_key)
WHERE business_entity_id <> -1
