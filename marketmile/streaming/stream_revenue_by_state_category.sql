-- uses: revenue_cells
SELECT * FROM revenue_cells
