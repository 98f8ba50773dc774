-- uses: sold_items, clean_products
WITH monthly AS (
    SELECT
        product_category_name,
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        sum(price) AS amount
    FROM sold_items
    JOIN clean_products USING (product_id)
    GROUP BY ALL
),
calendar(product_category_name, purchase_month) AS (
    SELECT
        product_category_name,
        unnest(generate_series(min(purchase_month), max(purchase_month), INTERVAL 1 MONTH))::DATE
    FROM monthly
    GROUP BY product_category_name
)
SELECT
    *,
    100 * (sales / nullif(lag(sales) OVER timeline, 0) - 1) AS growth_percent,
    sum(sales) OVER timeline AS running_sales
FROM (
    SELECT calendar.*, coalesce(amount, 0)::DOUBLE AS sales
    FROM calendar
    LEFT JOIN monthly USING (product_category_name, purchase_month)
)
WINDOW timeline AS (PARTITION BY product_category_name ORDER BY purchase_month)
