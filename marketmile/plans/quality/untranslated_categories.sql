-- uses: item_routes, order_totals
WITH missing AS (
    SELECT
        product_category_name,
        count(DISTINCT product_id) AS product_count,
        coalesce(sum(price) FILTER (product_weight_g IS NOT NULL), 0)::DOUBLE AS sales,
        coalesce(sum(paid) FILTER (product_weight_g IS NOT NULL), 0)::DOUBLE AS revenue
    FROM products
    LEFT JOIN category_translation USING (product_category_name)
    LEFT JOIN (FROM item_routes JOIN order_totals USING (order_id)) USING (product_id)
    WHERE product_category_name IS NOT NULL AND product_category_name_english IS NULL
    GROUP BY product_category_name
)
SELECT *, (
    SELECT min(product_category_name_english)
    FROM category_translation AS known
    WHERE lower(trim(regexp_replace(known.product_category_name, '[\s\x0B]+', ' ', 'g'), ' '))
        = lower(trim(regexp_replace(missing.product_category_name, '[\s\x0B]+', ' ', 'g'), ' '))
) AS suggested_name
FROM missing
