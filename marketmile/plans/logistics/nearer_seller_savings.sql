-- uses: item_routes, zip_distances
WITH items AS (
    SELECT *, customer_zip_code_prefix AS zip
    FROM item_routes
    WHERE isfinite(distance_km)
),
nearest AS (
    SELECT product_id, zip, min(km) AS km
    FROM (SELECT DISTINCT product_id, zip FROM items)
    JOIN (SELECT DISTINCT product_id, seller_zip_code_prefix AS other_zip FROM items)
        USING (product_id)
    JOIN zip_distances USING (zip, other_zip)
    GROUP BY product_id, zip
)
SELECT
    product_id,
    count(DISTINCT seller_id) AS seller_count,
    count(*) AS item_count,
    sum(distance_km) AS actual_km,
    sum(km) AS nearest_km
FROM items
JOIN nearest USING (product_id, zip)
GROUP BY product_id
HAVING seller_count >= 2
