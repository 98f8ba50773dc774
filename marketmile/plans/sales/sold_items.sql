-- uses: clean_orders
SELECT * REPLACE (coalesce(price, 0) AS price)
FROM order_items
JOIN clean_orders USING (order_id)
