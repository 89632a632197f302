WITH pooled (state, city) AS (
    SELECT customer_state, customer_city FROM customers
    UNION ALL
    SELECT seller_state, seller_city FROM sellers
    UNION ALL
    SELECT geolocation_state, geolocation_city FROM geolocation
)
SELECT
    state,
    trim(regexp_replace(
        replace(replace(replace(replace(replace(strip_accents(lower(city)),
            'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'ø', 'o'), 'ł', 'l'),
        '[^a-z0-9]+', ' ', 'g')) AS city_norm,
    sum(n)::BIGINT AS n_rows,
    count(*) AS n_spellings,
    first(city ORDER BY n DESC, city) AS top_spelling,
    max(n) AS top_rows
FROM (SELECT *, count(*) AS n FROM pooled GROUP BY ALL)
GROUP BY ALL
