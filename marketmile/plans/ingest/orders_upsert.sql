-- uses: order_versions
SELECT * EXCLUDE (update_id, exported_at, version_no)
FROM (
    SELECT * FROM order_versions QUALIFY version_no = max(version_no) OVER (PARTITION BY order_id)
)
WHERE order_status <> 'unavailable'
    AND (
        order_status <> 'delivered'
        OR order_approved_at IS NOT NULL
        OR order_delivered_carrier_date IS NOT NULL
        OR order_delivered_customer_date IS NOT NULL
    )
