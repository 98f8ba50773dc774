-- uses: zip_centroids
SELECT *
FROM zip_centroids AS centroids(zip, lat, lng)
WHERE zip IS NOT NULL AND isfinite(lat) AND isfinite(lng)
