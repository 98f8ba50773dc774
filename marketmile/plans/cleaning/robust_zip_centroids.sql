WITH points AS (
    SELECT DISTINCT zip, lat, lng
    FROM geolocation AS samples(zip, lat, lng)
    WHERE zip IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
medians AS (
    SELECT zip, median(lat) AS median_lat, median(lng) AS median_lng FROM points GROUP BY zip
)
SELECT
    zip,
    count(*) AS point_count,
    median_lat,
    median_lng,
    count(*) FILTER (
        sin(radians(lat)) * sin(radians(median_lat))
        + cos(radians(lat)) * cos(radians(median_lat)) * cos(radians(lng - median_lng))
        < cos(50 / 6371)
    ) AS stray_count
FROM points
JOIN medians USING (zip)
GROUP BY zip, median_lat, median_lng
