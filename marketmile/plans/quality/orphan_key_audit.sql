WITH links(child_table, child_column, used, known) AS (
    SELECT 'order_items', 'order_id', list(order_id), (SELECT list(order_id) FROM market_orders)
    FROM order_items
    UNION ALL
    SELECT 'order_payments', 'order_id', list(order_id), (SELECT list(order_id) FROM market_orders)
    FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'order_id', list(order_id), (SELECT list(order_id) FROM market_orders)
    FROM order_reviews
    UNION ALL
    SELECT 'market_orders', 'customer_id', list(customer_id),
        (SELECT list(customer_id) FROM customers)
    FROM market_orders
    UNION ALL
    SELECT 'order_items', 'product_id', list(product_id), (SELECT list(product_id) FROM products)
    FROM order_items
    UNION ALL
    SELECT 'order_items', 'seller_id', list(seller_id), (SELECT list(seller_id) FROM sellers)
    FROM order_items
    UNION ALL
    SELECT 'products', 'product_category_name', list(product_category_name),
        (SELECT list(product_category_name) FROM category_translation)
    FROM products
    UNION ALL
    SELECT 'customers', 'customer_zip_code_prefix', list(customer_zip_code_prefix::TEXT),
        (SELECT list(geolocation_zip_code_prefix::TEXT) FROM geolocation)
    FROM customers
    UNION ALL
    SELECT 'sellers', 'seller_zip_code_prefix', list(seller_zip_code_prefix::TEXT),
        (SELECT list(geolocation_zip_code_prefix::TEXT) FROM geolocation)
    FROM sellers
),
orphans AS (
    SELECT child_table, child_column, count(value) AS n, count(DISTINCT value) AS kinds
    FROM (SELECT child_table, child_column, unnest(used) AS value FROM links)
    ANTI JOIN (SELECT child_table, child_column, unnest(known) AS value FROM links)
        USING (child_table, child_column, value)
    GROUP BY child_table, child_column
)
SELECT
    child_table,
    child_column,
    coalesce(len(used), 0) AS child_rows,
    coalesce(len(used) - list_count(used), 0) AS null_rows,
    coalesce(n, 0) AS orphan_rows,
    coalesce(kinds, 0) AS orphan_values
FROM links
LEFT JOIN orphans USING (child_table, child_column)
