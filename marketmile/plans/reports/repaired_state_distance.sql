-- uses: clean_orders, trim_sellers, robust_zip_centroids
WITH places(zip, lat, lng) AS (
    SELECT wanted.zip, median_lat, median_lng
    FROM (
        SELECT customer_zip_code_prefix FROM customers
        UNION
        SELECT seller_zip_code_prefix FROM sellers
    ) AS wanted(zip)
    LEFT JOIN robust_zip_centroids AS source ON true
    QUALIFY row_number() OVER (
        PARTITION BY wanted.zip ORDER BY abs(source.zip::BIGINT - wanted.zip), source.zip
    ) = 1
),
items AS (
    SELECT seller_state, product_id, 2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
    )) AS km
    FROM order_items
    JOIN clean_orders USING (order_id)
    JOIN customers USING (customer_id)
    JOIN trim_sellers USING (seller_id)
    JOIN places AS a ON a.zip = customer_zip_code_prefix
    JOIN places AS b ON b.zip = seller_zip_code_prefix
)
SELECT
    seller_state,
    coalesce(avg(km), (SELECT avg(floor(km)) FROM items WHERE seller_state = 'SP' AND km > 0))
        AS avg_distance_km,
    count(product_id) AS product_count
FROM items
GROUP BY seller_state
