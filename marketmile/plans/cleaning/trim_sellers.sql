-- uses: clean_sellers
SELECT
    trim(seller_id, ' ') AS seller_id,
    seller_zip_code_prefix,
    trim(seller_city, ' ') AS seller_city,
    trim(seller_state, ' ') AS seller_state
FROM clean_sellers
