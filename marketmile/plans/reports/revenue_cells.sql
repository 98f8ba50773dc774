-- uses: item_routes, clean_products
SELECT seller_state, product_category_name, sum(coalesce(payment_value, 0))::DOUBLE AS total_revenue
FROM item_routes
JOIN order_payments USING (order_id)
JOIN clean_products USING (product_id)
GROUP BY seller_state, product_category_name
