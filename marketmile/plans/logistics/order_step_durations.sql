WITH steps AS (
    SELECT
        customer_state,
        epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approval,
        epoch(order_delivered_carrier_date - order_approved_at) / 3600 AS handling,
        epoch(order_delivered_customer_date - order_delivered_carrier_date) / 3600 AS transit
    FROM market_orders
    JOIN customers USING (customer_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT
    customer_state,
    median(approval) FILTER (approval >= 0) AS approval_hours,
    median(handling) FILTER (handling >= 0) AS handling_hours,
    median(transit) FILTER (transit >= 0) AS transit_hours
FROM steps
WHERE greatest(approval, handling, transit) >= 0
GROUP BY customer_state
