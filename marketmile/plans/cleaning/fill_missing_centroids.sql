-- uses: zip_positions
SELECT wanted.zip, source.zip AS source_zip, lat, lng
FROM (
    SELECT customer_zip_code_prefix FROM customers
    UNION
    SELECT seller_zip_code_prefix FROM sellers
) AS wanted(zip)
LEFT JOIN zip_positions AS source ON true
WHERE wanted.zip IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY wanted.zip ORDER BY abs(source.zip::BIGINT - wanted.zip), source.zip
) = 1
