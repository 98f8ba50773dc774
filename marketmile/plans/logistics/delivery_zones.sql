-- uses: zip_distances
WITH RECURSIVE neighbours AS (
    SELECT zip, other_zip FROM zip_distances WHERE km <= 5
),
reached(zip, origin) AS (
    SELECT zip, zip FROM neighbours GROUP BY zip HAVING zip = min(other_zip)
    UNION
    SELECT other_zip, origin FROM reached JOIN neighbours USING (zip)
)
SELECT zip, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_size, neighbour_count
FROM (SELECT zip, min(origin) AS zone_id FROM reached GROUP BY zip)
JOIN (SELECT zip, count(*) - 1 AS neighbour_count FROM neighbours GROUP BY zip) USING (zip)
