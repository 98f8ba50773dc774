-- uses: clean_orders
SELECT
    order_status,
    count(*) AS raw_count,
    count(*) FILTER (order_status <> 'unavailable') AS available_count,
    count(*) FILTER (order_id IN (SELECT order_id FROM clean_orders)) AS kept_count
FROM market_orders
GROUP BY order_status
