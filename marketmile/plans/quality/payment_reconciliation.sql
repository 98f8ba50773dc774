WITH billings AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id
),
receipts AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS received
    FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY order_id
)
SELECT
    order_id,
    due::DOUBLE AS billed,
    received::DOUBLE AS paid,
    (coalesce(received, 0) - coalesce(due, 0))::DOUBLE AS difference,
    CASE
        WHEN due IS NULL THEN 'no_items'
        WHEN received IS NULL THEN 'no_payment'
        WHEN received > due THEN 'overpaid'
        ELSE 'underpaid'
    END AS finding
FROM billings
FULL JOIN receipts USING (order_id)
WHERE due IS DISTINCT FROM received
