-- uses: clean_orders, clean_sellers, translated_products
SELECT DISTINCT
    order_id,
    order_item_id,
    order_purchase_timestamp::DATE AS purchase_date,
    price::DOUBLE AS price,
    freight_value::DOUBLE AS freight_value,
    customer_unique_id,
    seller.seller_id,
    seller_state,
    product.product_id,
    product_category_name
FROM order_items
JOIN clean_orders USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN clean_sellers AS seller ON seller.seller_id = order_items.seller_id
LEFT JOIN translated_products AS product ON product.product_id = order_items.product_id
