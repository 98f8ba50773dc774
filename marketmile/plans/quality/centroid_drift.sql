-- uses: zip_positions, robust_zip_centroids
SELECT
    zip,
    6371 * acos(least(1, greatest(-1,
        sin(radians(lat)) * sin(radians(median_lat))
        + cos(radians(lat)) * cos(radians(median_lat)) * cos(radians(lng - median_lng))
    ))) AS drift_km,
    point_count,
    stray_count
FROM zip_positions
JOIN robust_zip_centroids USING (zip)
WHERE drift_km > 10
