SELECT calendar_year, category_name, sum(line_total) AS revenue, sum(f.tax_amt) AS tax_amt,
       sum(f.freight) AS freight, sum(line_total + f.tax_amt + f.freight) AS billed_total
FROM facts f
GROUP BY calendar_year, category_name
