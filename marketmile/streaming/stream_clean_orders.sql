-- uses: clean_orders
SELECT * FROM clean_orders
