-- uses: revenue_cells
SELECT
    product_category_name,
    sum(if(seller_state = 'SP', total_revenue, 0)) AS SP,
    sum(if(seller_state = 'BV', total_revenue, 0)) AS BV,
    sum(if(seller_state = 'CQ', total_revenue, 0)) AS CQ,
    sum(if(seller_state = 'DL', total_revenue, 0)) AS DL,
    sum(if(seller_state = 'EM', total_revenue, 0)) AS EM,
    sum(if(seller_state = 'ZZ', total_revenue, 0)) AS ZZ
FROM revenue_cells
GROUP BY product_category_name
