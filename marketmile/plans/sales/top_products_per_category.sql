-- uses: sold_items, clean_products
SELECT
    product_category_name,
    row_number() OVER (category ORDER BY sum(price) DESC, product_id)::INT AS sales_rank,
    product_id,
    count(*) AS item_count,
    sum(price)::DOUBLE AS sales,
    100 * sales / nullif(sum(sum(price)) OVER category, 0) AS category_percent
FROM sold_items
JOIN clean_products USING (product_id)
GROUP BY product_category_name, product_id
WINDOW category AS (PARTITION BY product_category_name)
QUALIFY sales_rank <= 10
