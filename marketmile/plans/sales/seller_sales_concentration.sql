-- uses: sold_items
SELECT
    seller_id,
    sum(price)::DOUBLE AS sales,
    row_number() OVER ranking AS sales_rank,
    100 * (sum(sum(price)) OVER ranking)::DOUBLE / nullif(sum(sum(price)) OVER (), 0)
        AS cumulative_percent
FROM sold_items
WHERE seller_id IS NOT NULL
GROUP BY seller_id
WINDOW ranking AS (ORDER BY sum(price) DESC, seller_id)
