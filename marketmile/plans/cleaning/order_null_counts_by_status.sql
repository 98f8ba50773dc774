-- uses: clean_orders
SELECT
    stage,
    order_status,
    count(*) - count(order_approved_at) AS order_approved_at_null_count,
    count(*) - count(order_delivered_carrier_date) AS order_delivered_carrier_date_null_count,
    count(*) - count(order_delivered_customer_date) AS order_delivered_customer_date_null_count
FROM (
    SELECT 'before' AS stage, * FROM market_orders WHERE order_status <> 'unavailable'
    UNION ALL
    SELECT 'after', * FROM clean_orders
)
GROUP BY stage, order_status
