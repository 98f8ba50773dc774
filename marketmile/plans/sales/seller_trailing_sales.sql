-- uses: sold_items
WITH sales AS (
    SELECT seller_id, order_purchase_timestamp::DATE AS sold_on, customer_unique_id, price
    FROM sold_items
    LEFT JOIN customers USING (customer_id)
)
SELECT
    seller_id,
    purchase_date,
    sum(price) FILTER (sold_on = purchase_date)::DOUBLE AS day_sales,
    sum(price)::DOUBLE AS sales_30d,
    count(DISTINCT customer_unique_id) AS buyers_30d
FROM (SELECT DISTINCT seller_id, sold_on AS purchase_date FROM sales)
JOIN sales USING (seller_id)
WHERE sold_on BETWEEN purchase_date - 29 AND purchase_date
GROUP BY seller_id, purchase_date
