-- uses: revenue_cells
SELECT *, 100 * total_revenue / nullif(state_revenue, 0) AS percentage_of_revenue
FROM (
    SELECT *, round(sum(total_revenue) OVER (PARTITION BY seller_state), 2) AS state_revenue
    FROM revenue_cells
)
