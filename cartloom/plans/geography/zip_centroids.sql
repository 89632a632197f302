SELECT
    geolocation_zip_code_prefix AS zip_prefix,
    avg(geolocation_lat) AS lat_mean,
    avg(geolocation_lng) AS lng_mean,
    count(*) AS n_points
FROM geolocation
GROUP BY ALL
