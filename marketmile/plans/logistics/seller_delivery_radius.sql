-- uses: item_routes
SELECT
    seller_id,
    count(*) AS item_count,
    avg(distance_km) AS mean_km,
    quantile_cont(distance_km, 0.5) AS median_km,
    quantile_cont(distance_km, 0.9) AS p90_km,
    max(distance_km) AS max_km
FROM item_routes
WHERE isfinite(distance_km)
GROUP BY seller_id
