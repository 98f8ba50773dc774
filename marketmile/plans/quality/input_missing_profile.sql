WITH tables AS (
    SELECT 'customers' AS table_name, COLUMNS(*)::TEXT FROM customers
    UNION ALL BY NAME SELECT 'sellers' AS table_name, COLUMNS(*)::TEXT FROM sellers
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::TEXT FROM products
    UNION ALL BY NAME SELECT 'geolocation' AS table_name, COLUMNS(*)::TEXT FROM geolocation
    UNION ALL BY NAME SELECT 'market_orders' AS table_name, COLUMNS(*)::TEXT FROM market_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, COLUMNS(*)::TEXT FROM order_items
    UNION ALL BY NAME SELECT 'order_payments' AS table_name, COLUMNS(*)::TEXT FROM order_payments
    UNION ALL BY NAME SELECT 'order_reviews' AS table_name, COLUMNS(*)::TEXT FROM order_reviews
    UNION ALL BY NAME
    SELECT 'category_translation' AS table_name, COLUMNS(*)::TEXT FROM category_translation
),
sizes AS (
    SELECT table_name, count(*) AS n FROM tables GROUP BY table_name
),
cells(table_name, column_name, value) AS (
    UNPIVOT tables ON COLUMNS(* EXCLUDE table_name)
)
SELECT
    table_name,
    column_name,
    coalesce(n, 0) AS row_count,
    coalesce(n, 0) - count(value) AS null_count,
    count(*) FILTER (data_type = 'DOUBLE' AND value IN ('nan', '-nan')) AS nan_count,
    count(*) FILTER (regexp_full_match(value, '[\s\x0B]*')) AS blank_count
FROM information_schema.columns
LEFT JOIN sizes USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN (
    'customers', 'sellers', 'products', 'geolocation', 'market_orders',
    'order_items', 'order_payments', 'order_reviews', 'category_translation'
)
GROUP BY table_name, column_name, n
