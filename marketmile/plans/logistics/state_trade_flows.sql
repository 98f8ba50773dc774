-- uses: item_routes
SELECT
    seller_state,
    customer_state,
    count(*) AS item_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DOUBLE AS sales,
    avg(distance_km) FILTER (isfinite(distance_km)) AS avg_distance_km
FROM item_routes
GROUP BY seller_state, customer_state
