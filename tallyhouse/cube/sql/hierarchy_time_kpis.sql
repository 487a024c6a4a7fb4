WITH counted AS (
    -- Each fact counts for its own month, the later ones of its year, and the one a year on.
    SELECT f.*, level_no::INT AS level_no, months_on,
           (date_trunc('month', order_day) + to_months(months_on::INT))::DATE AS month_start
    FROM facts f, range(4) levels(level_no), range(13) shifts(months_on)
    WHERE months_on = 12 AND calendar_year < 2030 OR calendar_month + months_on <= 12
),
cells AS (
    SELECT level_no, if(level_no >= 1, category_name, NULL) AS category_name,
           if(level_no >= 2, subcategory_name, NULL) AS subcategory_name,
           if(level_no >= 3, product_name, NULL) AS product_name, month_start,
           sum(line_total) FILTER (WHERE months_on = 0) AS revenue,
           sum(line_total) FILTER (WHERE months_on < 12) AS ytd_revenue,
           sum(line_total) FILTER (WHERE months_on = 12) AS pytd_revenue,
           sum(gross_margin) FILTER (WHERE months_on = 0) AS gross_margin
    FROM counted
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (gross_margin),
       coalesce((coalesce(revenue, 0) - pytd_revenue) / nullif(pytd_revenue, 0), 0)
           AS revenue_growth_pct,
       sign(coalesce(revenue, 0) - pytd_revenue)::INT AS trend,
       CASE WHEN revenue = 0 THEN -1
            WHEN 10 * gross_margin * sign(revenue) >= 3 * abs(revenue) THEN 1
            WHEN 10 * gross_margin * sign(revenue) >= 2 * abs(revenue) THEN 0
            ELSE -1
       END AS margin_status
FROM cells
