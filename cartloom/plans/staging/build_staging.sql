WITH places AS (
    SELECT DISTINCT
        geolocation_zip_code_prefix,
        geolocation_state,
        trim(regexp_replace(
            replace(replace(replace(replace(replace(strip_accents(lower(geolocation_city)),
                'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'ø', 'o'), 'ł', 'l'),
            '[^a-z0-9]+', ' ', 'g'))
    FROM geolocation
)
SELECT 'stg_geolocation' AS table_name, count(*) AS n_rows, 6 AS n_columns FROM places
UNION ALL SELECT 'stg_customers', count(*), 5 FROM customers
UNION ALL SELECT 'stg_categories', count(*), 2 FROM categories
UNION ALL SELECT 'stg_sellers', count(*), 4 FROM sellers
UNION ALL SELECT 'stg_products', count(*), 9 FROM products
UNION ALL SELECT 'stg_orders', count(*), 11 FROM shop_orders
UNION ALL SELECT 'stg_items', count(*), 8 FROM order_items
UNION ALL SELECT 'stg_payments', count(*), 6 FROM order_payments
UNION ALL SELECT 'stg_reviews', count(*), 8 FROM order_reviews
