-- uses: buyer_orders, order_totals
SELECT
    customer_unique_id,
    ((SELECT max(order_purchase_timestamp)::DATE FROM market_orders) - max(bought_on))::INT
        AS recency_days,
    count(*) AS order_count,
    coalesce(sum(paid), 0)::DOUBLE AS paid_total,
    (max(bought_on) - min(bought_on)) / nullif(count(*) - 1, 0) AS avg_gap_days
FROM buyer_orders
LEFT JOIN order_totals USING (order_id)
GROUP BY customer_unique_id
