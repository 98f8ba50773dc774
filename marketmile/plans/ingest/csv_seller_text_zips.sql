-- uses: delivered_fields, zip_centroids
SELECT
    line_id,
    fields[1] AS seller_id,
    geolocation_zip_code_prefix AS seller_zip_code_prefix,
    geolocation_lat,
    geolocation_lng
FROM delivered_fields
JOIN zip_centroids ON geolocation_zip_code_prefix
    = try_cast(regexp_extract(fields[2], '^[ \t]*(\d{1,5})[ \t]*$', 1) AS INT)
WHERE source_table = 'sellers'
