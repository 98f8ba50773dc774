-- uses: clean_orders, clean_products, order_totals, zip_centroids
SELECT
    CASE
        WHEN market_orders.order_id IS NULL THEN 'no_order'
        WHEN order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'order_dropped'
        WHEN customers.customer_id IS NULL THEN 'no_customer'
        WHEN home.geolocation_zip_code_prefix IS NULL THEN 'customer_zip_unknown'
        WHEN sellers.seller_id IS NULL THEN 'no_seller'
        WHEN origin.geolocation_zip_code_prefix IS NULL THEN 'seller_zip_unknown'
        WHEN paid IS NULL THEN 'no_payment'
        WHEN clean_products.product_id IS NULL THEN 'product_dropped'
        ELSE 'reported'
    END AS outcome,
    count(*) AS item_count,
    coalesce(sum(price), 0)::DOUBLE AS price_total
FROM order_items
LEFT JOIN market_orders USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN zip_centroids AS home ON home.geolocation_zip_code_prefix = customer_zip_code_prefix
LEFT JOIN zip_centroids AS origin ON origin.geolocation_zip_code_prefix = seller_zip_code_prefix
LEFT JOIN order_totals USING (order_id)
LEFT JOIN clean_products USING (product_id)
GROUP BY outcome
