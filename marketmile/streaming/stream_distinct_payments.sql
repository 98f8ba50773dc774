SELECT DISTINCT * REPLACE (payment_value::DOUBLE AS payment_value) FROM order_payments
