-- uses: seller_customer_distance
SELECT
    row_number() OVER (
        ORDER BY round(distance_km, 3) DESC, order_id, product_id NULLS FIRST, seller_id
    )::INT AS position,
    *
FROM seller_customer_distance
WHERE isfinite(distance_km)
QUALIFY position <= 20
