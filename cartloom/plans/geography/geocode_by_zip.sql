WITH parties (party, party_id, zip_prefix) AS (
    SELECT 'customer', customer_id, customer_zip_code_prefix FROM customers
    UNION ALL
    SELECT 'seller', seller_id, seller_zip_code_prefix FROM sellers
), centroids (zip_prefix, lat, lng, n) AS (
    SELECT geolocation_zip_code_prefix, avg(geolocation_lat), avg(geolocation_lng), count(*)
    FROM geolocation
    GROUP BY ALL
)
SELECT parties.*, lat, lng, coalesce(n, 0) AS n_points
FROM parties
LEFT JOIN centroids USING (zip_prefix)
