SELECT
    geolocation_zip_code_prefix AS zip_prefix,
    geolocation_state,
    trim(regexp_replace(
        replace(replace(replace(replace(replace(strip_accents(lower(geolocation_city)),
            'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'ø', 'o'), 'ł', 'l'),
        '[^a-z0-9]+', ' ', 'g')) AS geolocation_city_norm,
    avg(geolocation_lat) AS lat_mean,
    avg(geolocation_lng) AS lng_mean,
    count(*) AS n_points
FROM geolocation
GROUP BY ALL
