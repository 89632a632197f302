WITH locations AS (
    SELECT
        geolocation_zip_code_prefix AS zip,
        radians(avg(geolocation_lat)) AS lat,
        radians(avg(geolocation_lng)) AS lng
    FROM geolocation
    GROUP BY zip
    HAVING isfinite(lat) AND isfinite(lng)
), demand AS (
    SELECT customer_zip_code_prefix AS zip, count(*) AS n_customers FROM customers GROUP BY ALL
), in_range AS (
    SELECT a.zip, seller_id, 2 * 6371 * asin(sqrt(least(1, greatest(0,
        sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ^ 2
    )))) AS km
    FROM locations a, sellers JOIN locations b ON b.zip = seller_zip_code_prefix
    WHERE km <= 50
)
SELECT
    zip AS zip_prefix,
    n_customers,
    count(seller_id) AS n_sellers,
    first(seller_id ORDER BY km, seller_id) AS nearest_seller_id,
    min(km) AS nearest_km
FROM demand
JOIN locations USING (zip)
LEFT JOIN in_range USING (zip)
GROUP BY ALL
