-- uses: sold_items, clean_sellers, translated_products
WITH receipts AS (
    SELECT order_id, sum(payment_value) AS paid
    FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY order_id
),
shares AS (
    SELECT *, coalesce(
        charge::DOUBLE / nullif(sum(charge) OVER (PARTITION BY order_id), 0),
        1 / count(*) OVER (PARTITION BY order_id)
    ) AS share
    FROM (SELECT DISTINCT *, price + coalesce(freight_value, 0) AS charge FROM sold_items)
)
SELECT
    seller_state,
    product_category_name,
    count(*) AS item_count,
    sum(coalesce(paid, 0) * share) AS allocated_revenue
FROM shares
LEFT JOIN receipts USING (order_id)
LEFT JOIN clean_sellers USING (seller_id)
LEFT JOIN translated_products USING (product_id)
GROUP BY seller_state, product_category_name
