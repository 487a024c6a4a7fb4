SELECT order_date::DATE AS order_day, coalesce(t.territory_id, -1) AS territory_id,
       count(*) AS order_count, sum(sub_total) AS revenue, sum(tax_amt) AS tax_amt,
       sum(freight) AS freight
FROM deciding_changes c
LEFT JOIN sales_territory t ON t.territory_id = c.territory_id
WHERE change_op <> 'D'
GROUP BY 1, 2
