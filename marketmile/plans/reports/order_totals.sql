SELECT order_id, coalesce(sum(payment_value), 0) AS paid FROM order_payments GROUP BY order_id
