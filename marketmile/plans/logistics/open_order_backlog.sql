-- uses: clean_orders
WITH open_days AS (
    SELECT
        customer_state,
        unnest(generate_series(
            order_purchase_timestamp::DATE,
            least(
                order_delivered_customer_date::DATE - 1,
                (SELECT max(order_purchase_timestamp)::DATE FROM market_orders)
            ),
            INTERVAL 1 DAY
        ))::DATE AS backlog_date
    FROM clean_orders
    JOIN customers USING (customer_id)
    WHERE order_status <> 'canceled'
)
SELECT customer_state, backlog_date, count(*) AS open_orders
FROM open_days
GROUP BY customer_state, backlog_date
