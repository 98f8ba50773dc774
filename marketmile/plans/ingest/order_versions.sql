SELECT *, row_number() OVER (
    PARTITION BY order_id ORDER BY exported_at NULLS FIRST, update_id
) AS version_no
FROM (SELECT * FROM market_orders UNION BY NAME SELECT * FROM order_updates)
