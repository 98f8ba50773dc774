SELECT
    regexp_replace(seller_id, '[\s\x0B]+', ' ', 'g') AS seller_id,
    seller_zip_code_prefix,
    regexp_replace(seller_city, '[\s\x0B]+', ' ', 'g') AS seller_city,
    regexp_replace(seller_state, '[\s\x0B]+', ' ', 'g') AS seller_state
FROM sellers
