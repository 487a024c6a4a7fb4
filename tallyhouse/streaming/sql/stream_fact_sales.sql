SELECT date_key AS order_date_key, territory_id, count(*) AS line_count,
       count(DISTINCT sales_order_id) AS order_count, sum(line_total) AS revenue,
       sum(gross_margin) AS gross_margin, sum(tax_amt) AS tax_amt, sum(freight) AS freight
FROM facts
GROUP BY date_key, territory_id
