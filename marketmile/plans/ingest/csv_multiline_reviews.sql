SELECT * REPLACE (
    nullif(review_id, '') AS review_id,
    nullif(order_id, '') AS order_id,
    nullif(review_comment_title, '') AS review_comment_title,
    nullif(review_comment_message, '') AS review_comment_message
)
FROM order_reviews
