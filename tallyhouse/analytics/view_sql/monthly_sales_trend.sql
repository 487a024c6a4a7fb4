WITH buyers AS (
    SELECT calendar_year, int(order_date_key div 100 % 100) AS calendar_month, customer_key,
           sum(line_total) AS revenue, sum(gross_margin) AS gross_margin,
           count(DISTINCT sales_order_id) AS order_count
    FROM {database}.fact_sales
    GROUP BY ALL)
SELECT calendar_year, calendar_month,
       format_string('%d-%02d', calendar_year, calendar_month) AS month_label,
       sum(revenue) AS revenue, sum(gross_margin) AS gross_margin,
       sum(order_count) AS order_count, count(*) AS customer_count
FROM buyers
GROUP BY calendar_year, calendar_month
