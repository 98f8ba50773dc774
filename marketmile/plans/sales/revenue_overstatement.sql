-- uses: revenue_cells, allocated_revenue
SELECT
    allocated.seller_state,
    coalesce(reported.revenue, 0) AS reported_revenue,
    allocated.revenue AS allocated_revenue,
    reported_revenue / nullif(allocated.revenue, 0) AS factor
FROM (
    SELECT seller_state, sum(cells.allocated_revenue) AS revenue
    FROM allocated_revenue AS cells
    GROUP BY seller_state
) AS allocated
LEFT JOIN (
    SELECT seller_state, sum(total_revenue) AS revenue FROM revenue_cells GROUP BY seller_state
) AS reported ON reported.seller_state IS NOT DISTINCT FROM allocated.seller_state
