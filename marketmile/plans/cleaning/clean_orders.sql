SELECT *
FROM market_orders
WHERE order_status <> 'unavailable'
    AND NOT (
        order_status = 'delivered'
        AND order_approved_at IS NULL
        AND order_delivered_carrier_date IS NULL
        AND order_delivered_customer_date IS NULL
    )
