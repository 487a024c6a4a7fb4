SELECT sales_order_id, sales_order_detail_id, date_key AS order_date_key, customer_id, version_no,
       product_id, territory_id, sales_person_id, order_qty, unit_price, unit_price_discount,
       line_total, standard_cost, tax_amt, freight, gross_margin
FROM versioned_facts
