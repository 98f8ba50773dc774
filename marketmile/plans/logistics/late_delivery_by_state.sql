SELECT
    customer_state,
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    count(*) AS delivered_count,
    count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)
        AS late_count,
    100 * late_count / delivered_count AS late_percent,
    avg(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
        AS avg_delivery_days
FROM market_orders
JOIN customers USING (customer_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY customer_state, purchase_month
