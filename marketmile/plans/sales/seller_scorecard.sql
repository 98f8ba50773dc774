-- uses: sold_items
WITH sold AS (
    SELECT
        seller_id,
        count(order_id) AS item_count,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(price), 0)::DOUBLE AS sales,
        count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_handover_count
    FROM sellers
    LEFT JOIN sold_items USING (seller_id)
    GROUP BY seller_id
),
rated AS (
    SELECT DISTINCT seller_id, order_id, review_id, review_score
    FROM sold_items
    JOIN order_reviews USING (order_id)
)
SELECT sold.*, count(review_score) AS review_count, avg(review_score) AS avg_review_score
FROM sold
LEFT JOIN rated USING (seller_id)
GROUP BY ALL
