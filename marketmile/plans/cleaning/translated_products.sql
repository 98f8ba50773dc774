SELECT
    product_id,
    product_weight_g,
    product_length_cm,
    product_height_cm,
    product_width_cm,
    product_category_name_english AS product_category_name
FROM products
LEFT JOIN category_translation USING (product_category_name)
