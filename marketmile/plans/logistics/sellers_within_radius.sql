-- uses: zip_positions, zip_distances
WITH demand AS (
    SELECT zip, count(*) AS customer_count
    FROM customers
    JOIN zip_positions ON zip = customer_zip_code_prefix
    GROUP BY zip
),
nearby AS (
    SELECT zip, km FROM zip_distances JOIN sellers ON seller_zip_code_prefix = other_zip
    WHERE km <= 50
)
SELECT zip, customer_count, count(km) AS seller_count, avg(km) AS avg_seller_km
FROM demand
LEFT JOIN nearby USING (zip)
GROUP BY zip, customer_count
