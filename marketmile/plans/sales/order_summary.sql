-- uses: clean_orders
WITH items AS (
    SELECT
        order_id,
        count(*) AS items,
        count(DISTINCT seller_id) AS sellers,
        sum(price) AS price,
        sum(freight_value) AS freight
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id
), payments AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS paid
    FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY order_id
), reviews AS (
    SELECT
        order_id,
        count(DISTINCT review_id) AS reviews,
        first(review_score ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC)
            FILTER (review_score IS NOT NULL) AS review_score
    FROM order_reviews
    GROUP BY order_id
)
SELECT
    order_id,
    order_status,
    order_purchase_timestamp,
    customer_unique_id,
    customer_state,
    coalesce(items.items, 0) AS item_count,
    coalesce(items.sellers, 0) AS seller_count,
    coalesce(price, 0)::DOUBLE AS price_total,
    coalesce(freight, 0)::DOUBLE AS freight_total,
    coalesce(payments.payments, 0) AS payment_count,
    coalesce(paid, 0)::DOUBLE AS paid_total,
    coalesce(reviews.reviews, 0) AS review_count,
    review_score,
    epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS delivery_days
FROM clean_orders
LEFT JOIN customers USING (customer_id)
LEFT JOIN items USING (order_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN reviews USING (order_id)
