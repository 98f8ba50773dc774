-- uses: revenue_by_state_category
SELECT
    states.seller_state,
    categories.product_category_name,
    coalesce(total_revenue, 0) AS total_revenue,
    coalesce(percentage_of_revenue, 0) AS percentage_of_revenue
FROM (SELECT DISTINCT seller_state FROM revenue_by_state_category) AS states
JOIN (SELECT DISTINCT product_category_name FROM revenue_by_state_category) AS categories ON true
LEFT JOIN revenue_by_state_category AS cell
    ON cell.seller_state IS NOT DISTINCT FROM states.seller_state
    AND cell.product_category_name = categories.product_category_name
