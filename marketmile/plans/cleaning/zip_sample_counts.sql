SELECT geolocation_zip_code_prefix, count(geolocation_zip_code_prefix) AS sample_count
FROM geolocation
GROUP BY geolocation_zip_code_prefix
