-- uses: located_items
SELECT DISTINCT * FROM located_items
