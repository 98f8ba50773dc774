-- uses: clean_orders
SELECT order_id, customer_unique_id, customer_state, order_purchase_timestamp::DATE AS bought_on
FROM clean_orders
JOIN customers USING (customer_id)
