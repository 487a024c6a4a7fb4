SELECT product_id, product_name, product_number, color, product_category_id, category_name,
       product_subcategory_id, subcategory_name, list_price, standard_cost,
       DATE '2014-12-31' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM products
