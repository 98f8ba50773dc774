WITH steps(order_id, step_no, step, happened_at) AS (
    SELECT order_id, 1, 'purchase', order_purchase_timestamp FROM market_orders
    UNION ALL SELECT order_id, 2, 'approval', order_approved_at FROM market_orders
    UNION ALL SELECT order_id, 3, 'carrier', order_delivered_carrier_date FROM market_orders
    UNION ALL SELECT order_id, 4, 'delivery', order_delivered_customer_date FROM market_orders
)
SELECT
    order_id,
    step,
    lag(step) OVER timeline AS previous_step,
    (epoch_us(lag(happened_at) OVER timeline) - epoch_us(happened_at)) / 1e6 AS seconds_early
FROM steps
WHERE happened_at IS NOT NULL
WINDOW timeline AS (PARTITION BY order_id ORDER BY step_no)
QUALIFY seconds_early > 0
