-- uses: product_pair_affinity
WITH RECURSIVE links(product_id, other) AS (
    SELECT product_a, product_b FROM product_pair_affinity
    UNION ALL
    SELECT product_b, product_a FROM product_pair_affinity
),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM links GROUP BY product_id HAVING product_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (product_id)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id)
