-- uses: zip_distances
WITH nearest AS (
    SELECT zip, seller_id, km
    FROM zip_distances
    JOIN sellers ON seller_zip_code_prefix = other_zip
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY km, seller_id) = 1
)
SELECT customer_id, seller_id, km AS distance_km
FROM customers
JOIN nearest ON zip = customer_zip_code_prefix
