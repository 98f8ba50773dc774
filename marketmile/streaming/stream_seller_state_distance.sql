-- uses: seller_state_distance
SELECT * FROM seller_state_distance
