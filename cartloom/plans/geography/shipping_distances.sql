WITH locations AS (
    SELECT
        geolocation_zip_code_prefix AS zip,
        radians(avg(geolocation_lat)) AS lat,
        radians(avg(geolocation_lng)) AS lng
    FROM geolocation
    GROUP BY zip
    HAVING isfinite(lat) AND isfinite(lng)
)
SELECT
    order_id,
    order_item_id,
    seller_zip_code_prefix AS seller_zip,
    customer_zip_code_prefix AS customer_zip,
    CASE WHEN a.zip IS NOT NULL AND b.zip IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, greatest(0,
        sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ^ 2
    )))) END AS distance_km,
    freight_value
FROM order_items
LEFT JOIN sellers USING (seller_id)
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN locations a ON a.zip = seller_zip_code_prefix
LEFT JOIN locations b ON b.zip = customer_zip_code_prefix
