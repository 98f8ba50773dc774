-- uses: sold_items, clean_products
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM sold_items
    JOIN clean_products USING (product_id)
),
basket_count AS (
    SELECT count(DISTINCT order_id) AS n FROM baskets
),
sets(order_id, names) AS (
    SELECT DISTINCT order_id, []::TEXT[] FROM baskets
    UNION ALL
    SELECT order_id, list_append(names, category) AS grown
    FROM sets
    JOIN baskets USING (order_id)
    WHERE len(names) = 0 OR category > names[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(2, n / 10000) FROM basket_count)
)
SELECT
    array_to_string(names, '|') AS categories,
    len(names)::INT AS set_size,
    count(*) AS order_count,
    count(*) / (SELECT n FROM basket_count) AS support
FROM sets
WHERE len(names) > 0
GROUP BY names
