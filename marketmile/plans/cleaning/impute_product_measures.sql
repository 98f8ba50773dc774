WITH known AS (
    SELECT
        product_id,
        product_category_name AS category,
        product_weight_g::DOUBLE AS g,
        if(isnan(product_length_cm), NULL, product_length_cm) AS l,
        if(isnan(product_height_cm), NULL, product_height_cm) AS h,
        if(isnan(product_width_cm), NULL, product_width_cm) AS w
    FROM products
),
means AS (
    SELECT category, avg(g) AS g, avg(l) AS l, avg(h) AS h, avg(w) AS w FROM known GROUP BY category
)
SELECT
    product_id,
    coalesce(known.g, means.g, avg(known.g) OVER ()) AS product_weight_g,
    coalesce(known.l, means.l, avg(known.l) OVER ()) AS product_length_cm,
    coalesce(known.h, means.h, avg(known.h) OVER ()) AS product_height_cm,
    coalesce(known.w, means.w, avg(known.w) OVER ()) AS product_width_cm,
    (4 - list_count([known.g, known.l, known.h, known.w]))::INT AS missing_count
FROM known
LEFT JOIN means USING (category)
