-- uses: zip_positions
SELECT
    a.zip,
    b.zip AS other_zip,
    2 * 6371 * asin(sqrt(least(1, abs(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
    )))) AS km
FROM zip_positions AS a, zip_positions AS b
