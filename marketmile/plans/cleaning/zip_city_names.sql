WITH spellings AS (
    SELECT
        geolocation_zip_code_prefix AS zip,
        trim(regexp_replace(strip_accents(lower(geolocation_city)), '[\s\x0B]+', ' ', 'g'), ' ')
            AS city,
        count(*) AS n
    FROM geolocation
    GROUP BY zip, city
)
SELECT
    zip,
    first(city ORDER BY n DESC, city) AS city,
    max(n) AS city_rows,
    sum(n)::BIGINT AS named_rows,
    count(*) AS name_count
FROM spellings
WHERE zip IS NOT NULL AND city <> ''
GROUP BY zip
