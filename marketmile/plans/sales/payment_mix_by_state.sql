-- uses: clean_orders
SELECT
    customer_state,
    payment_type,
    count(*) AS payment_count,
    coalesce(sum(payment_value), 0)::DOUBLE AS paid_total,
    100 * paid_total / nullif(sum(sum(payment_value)) OVER (PARTITION BY customer_state), 0)
        AS state_percent,
    avg(payment_installments) AS avg_installments
FROM order_payments
JOIN clean_orders USING (order_id)
JOIN customers USING (customer_id)
GROUP BY customer_state, payment_type
