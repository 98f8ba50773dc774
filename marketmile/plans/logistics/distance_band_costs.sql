-- uses: item_routes
SELECT
    (floor(nullif(distance_km, 'NaN'::DOUBLE) / 250) * 250)::INT AS band_from_km,
    count(*) AS item_count,
    avg(freight_value) AS avg_freight,
    100 * sum(freight_value) FILTER (price IS NOT NULL)::DOUBLE
        / nullif(sum(price) FILTER (freight_value IS NOT NULL), 0) AS freight_percent
FROM item_routes
GROUP BY band_from_km
