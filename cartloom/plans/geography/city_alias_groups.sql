WITH RECURSIVE sightings AS (
    SELECT
        geolocation_state AS state,
        geolocation_zip_code_prefix AS zip,
        trim(regexp_replace(
            replace(replace(replace(replace(replace(strip_accents(lower(geolocation_city)),
                'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'ø', 'o'), 'ł', 'l'),
            '[^a-z0-9]+', ' ', 'g')) AS name,
        count(*) AS n
    FROM geolocation
    WHERE name <> ''
    GROUP BY ALL
), names AS (
    SELECT state, name, sum(n)::BIGINT AS n FROM sightings GROUP BY ALL
), links AS (
    SELECT DISTINCT state, a.name, b.name AS linked
    FROM sightings a
    JOIN sightings b USING (state, zip)
    WHERE levenshtein(a.name, b.name) = 1
), reached (state, city_norm, name) AS (
    SELECT state, name, name FROM names
    UNION
    SELECT state, city_norm, linked FROM reached JOIN links USING (state, name)
)
SELECT
    state,
    city_norm,
    max(n) FILTER (name = city_norm) AS n_points,
    first(name ORDER BY n DESC, name) AS canonical_city,
    count(*) AS group_size
FROM reached
JOIN names USING (state, name)
GROUP BY ALL
