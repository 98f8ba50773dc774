SELECT
    product_category_name_english AS product_category_name,
    count(*) AS product_count,
    count(DISTINCT products.product_category_name) AS source_name_count
FROM products
LEFT JOIN category_translation USING (product_category_name)
GROUP BY product_category_name_english
