-- uses: clean_orders
SELECT
    order_purchase_timestamp::DATE AS purchase_date,
    customer_state,
    count(*) AS order_count,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase
FROM clean_orders
LEFT JOIN customers USING (customer_id)
GROUP BY purchase_date, customer_state
