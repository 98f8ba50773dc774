-- uses: item_routes
SELECT
    order_id,
    product_id,
    customer_id,
    customer_zip_code_prefix,
    geolocation_lat_cust,
    geolocation_lng_cust,
    seller_id,
    seller_zip_code_prefix,
    seller_state,
    geolocation_lat_sell,
    geolocation_lng_sell
FROM item_routes
