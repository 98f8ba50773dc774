-- uses: clean_orders
SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
    count(*) AS order_count,
    count(order_delivered_customer_date) AS delivered_count,
    min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase
FROM clean_orders
GROUP BY purchase_month
