WITH cells (table_name, column_name, value) AS (
    SELECT 'customers', 'customer_state', customer_state::VARCHAR FROM customers
    UNION ALL
    SELECT 'customers', 'customer_city', customer_city::VARCHAR FROM customers
    UNION ALL
    SELECT 'geolocation', 'geolocation_state', geolocation_state::VARCHAR FROM geolocation
    UNION ALL
    SELECT 'geolocation', 'geolocation_city', geolocation_city::VARCHAR FROM geolocation
    UNION ALL
    SELECT 'sellers', 'seller_state', seller_state::VARCHAR FROM sellers
    UNION ALL
    SELECT 'sellers', 'seller_city', seller_city::VARCHAR FROM sellers
    UNION ALL
    SELECT 'products', 'product_category_name', product_category_name::VARCHAR FROM products
), counted AS (
    SELECT *, count(*) AS n_rows FROM cells GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value)::INT AS position,
    value,
    n_rows
FROM counted
WHERE value IS NOT NULL
QUALIFY position <= 5
