-- uses: item_routes
WITH charges AS (
    SELECT distance_km AS km, product_weight_g / 1000 AS kg, freight_value::DOUBLE AS fee
    FROM item_routes
    JOIN products USING (product_id)
    WHERE isfinite(distance_km) AND kg IS NOT NULL AND fee IS NOT NULL
),
weight_alone AS (
    SELECT *, kg - regr_slope(kg, km) OVER () * km AS own_kg FROM charges
),
weight_rate AS (
    SELECT CASE
        WHEN max(kg) > min(kg) AND var_pop(own_kg) > 1e-12 * var_pop(kg)
        THEN regr_slope(fee, own_kg)
    END AS per_kg
    FROM weight_alone
    WHERE isfinite(own_kg)
),
tariff AS (
    SELECT
        regr_intercept(fee - per_kg * kg, km) AS intercept,
        regr_slope(fee - per_kg * kg, km) AS per_km,
        any_value(per_kg) AS per_kg
    FROM charges, weight_rate
)
SELECT
    (SELECT count(*) FROM charges) AS item_count,
    *,
    (SELECT sqrt(avg((fee - intercept - per_km * km - per_kg * kg) ^ 2)) FROM charges) AS rmse
FROM tariff
