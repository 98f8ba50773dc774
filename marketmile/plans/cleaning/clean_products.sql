-- uses: translated_products
SELECT *
FROM translated_products
WHERE product_category_name IS NOT NULL AND product_weight_g IS NOT NULL
