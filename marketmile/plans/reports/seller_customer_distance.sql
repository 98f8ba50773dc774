-- uses: item_routes
SELECT order_id, product_id, customer_id, seller_id, distance_km FROM item_routes
