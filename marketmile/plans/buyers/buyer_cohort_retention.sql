-- uses: buyer_orders
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_unique_id, date_trunc('month', min(bought_on))::DATE AS cohort_month
        FROM buyer_orders
        GROUP BY customer_unique_id
    )
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, bought_on)::INT AS months_since,
    count(DISTINCT customer_unique_id) AS active_buyers,
    cohort_size,
    100 * active_buyers / cohort_size AS retention_percent
FROM buyer_orders
JOIN cohorts USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
