-- uses: zip_positions
WITH uses(zip, role) AS (
    SELECT customer_zip_code_prefix, 'customer' FROM customers
    UNION ALL
    SELECT seller_zip_code_prefix, 'seller' FROM sellers
)
SELECT
    zip,
    if(zip IN (SELECT geolocation_zip_code_prefix FROM geolocation), 'no_coordinates', 'no_samples')
        AS problem,
    count(*) FILTER (role = 'customer') AS customer_count,
    count(*) FILTER (role = 'seller') AS seller_count
FROM uses
ANTI JOIN zip_positions USING (zip)
WHERE zip IS NOT NULL
GROUP BY zip
