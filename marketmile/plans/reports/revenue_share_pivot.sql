-- uses: revenue_grid
SELECT seller_state, product_category_name, percentage_of_revenue FROM revenue_grid
