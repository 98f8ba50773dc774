-- uses: item_routes
SELECT count(*) AS item_count, avg(if(isnan(distance_km), 0, floor(distance_km))) AS avg_distance_km
FROM item_routes
WHERE seller_state = 'SP' AND (distance_km > 0 OR isnan(distance_km))
