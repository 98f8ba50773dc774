-- uses: item_routes, anchor_mean_distance
SELECT
    seller_state,
    coalesce(
        nullif(avg(distance_km), 'NaN'::DOUBLE),
        (SELECT anchor.avg_distance_km FROM anchor_mean_distance AS anchor)
    ) AS avg_distance_km,
    count(product_id) AS product_count
FROM item_routes
GROUP BY seller_state
