-- uses: delivered_fields
WITH lines AS (
    SELECT * FROM delivered_fields WHERE source_table = 'order_items'
),
valid AS (
    SELECT
        line_id,
        fields[1] AS order_id,
        try_cast(fields[2] AS INT) AS order_item_id,
        fields[3] AS product_id,
        fields[4] AS seller_id,
        try_cast(fields[5] AS TIMESTAMP) AS shipping_limit_date,
        try_cast(fields[6] AS DOUBLE) AS price,
        try_cast(fields[7] AS DOUBLE) AS freight_value
    FROM lines
    WHERE len(fields) = 7
        AND order_id IS NOT NULL
        AND order_item_id IS NOT NULL
        AND regexp_full_match(fields[2], '[+-]?\d+')
        AND (
            fields[5] IS NULL
            OR strftime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') = fields[5]
            AND year(shipping_limit_date) BETWEEN 1 AND 9999
        )
        AND regexp_full_match(coalesce(fields[6], '0'), '-?\d{1,10}(\.\d{1,2})?')
        AND regexp_full_match(coalesce(fields[7], '0'), '-?\d{1,10}(\.\d{1,2})?')
)
SELECT line_id, valid.line_id IS NOT NULL AS is_valid, valid.* EXCLUDE (line_id)
FROM lines
LEFT JOIN valid USING (line_id)
