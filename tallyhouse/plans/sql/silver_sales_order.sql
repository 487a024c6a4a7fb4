SELECT sales_order_id, sales_order_detail_id, order_date, due_date, ship_date, order_status,
       online_order_flag, customer_id, sales_person_id, territory_id, bill_to_address_id,
       ship_to_address_id, product_id, special_offer_id, order_qty, unit_price, unit_price_discount,
       line_total, sub_total AS header_sub_total, tax_amt AS header_tax_amt,
       freight AS header_freight,
       allocated_tax_amt::DECIMAL(19, 4) AS allocated_tax_amt,
       allocated_freight::DECIMAL(19, 4) AS allocated_freight,
       carrier_tracking_number, currency_rate_id, modified_date,
       TIMESTAMP '2014-12-31 23:30:00' AS silver_load_date, true AS is_active,
       DATE '2014-12-31' AS valid_from, DATE '9999-12-31' AS valid_to
FROM allocated_lines
