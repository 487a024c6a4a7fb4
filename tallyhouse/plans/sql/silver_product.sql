SELECT product_id, product_name, product_number, color, standard_cost, list_price,
       product_subcategory_id, subcategory_name, product_category_id, category_name,
       sell_start_date::DATE AS sell_start_date, sell_end_date::DATE AS sell_end_date,
       finished_goods_flag, TIMESTAMP '2014-12-31 23:30:00' AS silver_load_date, true AS is_active,
       DATE '2014-12-31' AS valid_from, DATE '9999-12-31' AS valid_to
FROM products
