-- uses: order_versions, orders_upsert, order_totals
WITH touched AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE
    FROM order_versions
    WHERE order_id IN (SELECT order_id FROM order_updates)
    QUALIFY update_id IS NULL OR version_no = max(version_no) OVER (PARTITION BY order_id)
)
SELECT *, purchase_month IN (SELECT * FROM touched) AS refreshed
FROM (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        count(*) AS order_count,
        coalesce(sum(paid), 0)::DOUBLE AS paid_total
    FROM orders_upsert
    LEFT JOIN order_totals USING (order_id)
    GROUP BY purchase_month
)
