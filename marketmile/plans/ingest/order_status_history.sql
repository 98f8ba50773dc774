-- uses: order_versions
WITH starts AS (
    SELECT *
    FROM order_versions
    QUALIFY version_no = 1 OR order_status
        IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY version_no)
)
SELECT
    order_id,
    (row_number() OVER spells)::INT AS spell_no,
    order_status,
    exported_at AS valid_from,
    lead(exported_at) OVER spells AS valid_to
FROM starts
WINDOW spells AS (PARTITION BY order_id ORDER BY version_no)
