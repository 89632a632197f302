WITH uses (comparison, value, is_left) AS (
    SELECT 'state', customer_state::VARCHAR, true FROM customers
    UNION ALL
    SELECT 'state', seller_state::VARCHAR, false FROM sellers
    UNION ALL
    SELECT 'category', product_category_name::VARCHAR, true FROM products
    UNION ALL
    SELECT 'category', product_category_name::VARCHAR, false FROM categories
    UNION ALL
    SELECT 'customer_zip', customer_zip_code_prefix::VARCHAR, true FROM customers
    UNION ALL
    SELECT 'customer_zip', geolocation_zip_code_prefix::VARCHAR, false FROM geolocation
    UNION ALL
    SELECT 'seller_zip', seller_zip_code_prefix::VARCHAR, true FROM sellers
    UNION ALL
    SELECT 'seller_zip', geolocation_zip_code_prefix::VARCHAR, false FROM geolocation
)
SELECT
    comparison,
    value,
    count(*) FILTER (is_left) AS n_left,
    count(*) FILTER (NOT is_left) AS n_right,
    CASE WHEN n_right = 0 THEN 'left_only' WHEN n_left = 0 THEN 'right_only' ELSE 'both' END AS side
FROM uses
WHERE value IS NOT NULL
GROUP BY comparison, value
