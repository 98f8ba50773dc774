-- uses: translated_products, clean_products
SELECT 'translated' AS step, count(*) AS row_count FROM products
UNION ALL
SELECT 'with_category', count(product_category_name) FROM translated_products
UNION ALL
SELECT 'with_weight', count(*) FROM clean_products
