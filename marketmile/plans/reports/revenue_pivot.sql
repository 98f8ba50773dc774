-- uses: revenue_grid
SELECT
    product_category_name,
    coalesce(grid.seller_state, 'null') AS seller_state,
    sum(total_revenue) AS total_revenue
FROM revenue_grid AS grid
GROUP BY ALL
