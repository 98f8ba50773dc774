WITH keys(table_name, n, kinds) AS (
    SELECT 'market_orders', count(*), count(DISTINCT t) FROM market_orders AS t GROUP BY order_id
    UNION ALL
    SELECT 'order_items', count(*), count(DISTINCT t)
    FROM order_items AS t GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'order_payments', count(*), count(DISTINCT t)
    FROM order_payments AS t GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'order_reviews', count(*), count(DISTINCT t) FROM order_reviews AS t GROUP BY review_id
    UNION ALL
    SELECT 'geolocation', count(*), count(DISTINCT t)
    FROM geolocation AS t GROUP BY geolocation_zip_code_prefix
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(kinds), 0)::BIGINT AS distinct_rows,
    count(n) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys,
    coalesce(max(n), 0) AS max_rows_per_key
FROM unnest(['market_orders', 'order_items', 'order_payments', 'order_reviews', 'geolocation'])
    AS audited(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
