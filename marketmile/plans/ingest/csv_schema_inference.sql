WITH columns AS (
    SELECT table_name, column_name, ordinal_position::INT AS position
    FROM information_schema.columns
    WHERE table_name IN ('customers', 'market_orders', 'order_items', 'geolocation')
),
cells(table_name, column_name, value) AS (
    SELECT 'customers', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'market_orders', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM market_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_items', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM order_items) ON COLUMNS(*))
    UNION ALL
    SELECT 'geolocation', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM geolocation) ON COLUMNS(*))
)
SELECT
    table_name,
    column_name,
    position,
    CASE
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(try_cast(value AS DOUBLE) IS NOT NULL) THEN 'number'
        WHEN bool_and(try_cast(value AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
        ELSE 'text'
    END AS inferred_kind,
    count(value) AS value_count
FROM columns
LEFT JOIN (SELECT * FROM cells WHERE value <> '') USING (table_name, column_name)
GROUP BY table_name, column_name, position
