-- uses: translated_products
SELECT stage, counts.*
FROM (VALUES ('translated'), ('with_category')) AS stages(stage), LATERAL (
    SELECT
        count(*) - count(p.product_id) AS product_id,
        count(*) - count(p.product_weight_g) AS product_weight_g,
        count(*) FILTER (isnan(p.product_length_cm) IS NOT false) AS product_length_cm,
        count(*) FILTER (isnan(p.product_height_cm) IS NOT false) AS product_height_cm,
        count(*) FILTER (isnan(p.product_width_cm) IS NOT false) AS product_width_cm,
        count(*) - count(p.product_category_name) AS product_category_name
    FROM translated_products AS p
    WHERE stage = 'translated' OR p.product_category_name IS NOT NULL
) AS counts
