WITH latest AS (
    SELECT order_id, review_score
    FROM order_reviews
    WHERE review_score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC
    ) = 1
)
SELECT
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS delay_days,
    count(*) AS order_count,
    avg(review_score) AS avg_score,
    count(*) FILTER (review_score <= 2) AS low_score_count
FROM market_orders
JOIN latest USING (order_id)
WHERE order_status = 'delivered' AND delay_days IS NOT NULL
GROUP BY delay_days
