-- uses: sold_items, clean_products, clean_sellers
SELECT
    grouping(seller_state, product_category_name, purchase_year)::INT AS rolled_up,
    seller_state,
    product_category_name,
    purchase_year,
    count(*) AS item_count,
    count(DISTINCT order_id) AS order_count,
    sum(price)::DOUBLE AS sales
FROM (SELECT *, year(order_purchase_timestamp)::INT AS purchase_year FROM sold_items)
JOIN clean_products USING (product_id)
JOIN clean_sellers USING (seller_id)
GROUP BY CUBE (seller_state, product_category_name, purchase_year)
HAVING item_count > 0
