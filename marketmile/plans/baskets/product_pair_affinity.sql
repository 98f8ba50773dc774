-- uses: sold_items
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM sold_items WHERE product_id IS NOT NULL)
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.n AS orders_a,
    b.n AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM baskets AS a
JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
HAVING pair_orders >= 2
