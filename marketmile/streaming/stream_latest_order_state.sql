SELECT
    order_id,
    update_id,
    exported_at,
    order_status,
    order_delivered_customer_date,
    count(*) OVER (PARTITION BY order_id) AS update_count
FROM (SELECT DISTINCT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, update_id DESC) = 1
