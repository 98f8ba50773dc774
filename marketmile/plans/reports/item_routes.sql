-- uses: clean_orders, clean_sellers, zip_centroids
SELECT
    * EXCLUDE (lat1, lng1, lat2, lng2),
    lat1 AS geolocation_lat_cust,
    lng1 AS geolocation_lng_cust,
    lat2 AS geolocation_lat_sell,
    lng2 AS geolocation_lng_sell,
    CASE
        WHEN isfinite(lat1 + lng1 + lat2 + lng2) THEN 2 * 6371 * asin(sqrt(least(1, abs(
            sin(radians(lat2 - lat1) / 2) ^ 2
            + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lng2 - lng1) / 2) ^ 2
        ))))
        WHEN lat1 + lng1 + lat2 + lng2 IS NOT NULL THEN 'NaN'::DOUBLE
    END AS distance_km
FROM order_items
JOIN clean_orders USING (order_id)
JOIN customers USING (customer_id)
JOIN clean_sellers USING (seller_id)
JOIN zip_centroids AS a(customer_zip_code_prefix, lat1, lng1) USING (customer_zip_code_prefix)
JOIN zip_centroids AS b(seller_zip_code_prefix, lat2, lng2) USING (seller_zip_code_prefix)
