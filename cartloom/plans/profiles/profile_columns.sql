WITH measured (table_name, column_name, m) AS (
    SELECT 'customers', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM customers
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'geolocation', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM geolocation
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'categories', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM categories
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'sellers', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM sellers
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'products', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM products
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_orders', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM shop_orders
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_items', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM order_items
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_payments', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM order_payments
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'order_reviews', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM order_reviews
    ) ON COLUMNS(*))
)
SELECT
    table_name,
    column_name,
    ordinal_position AS position,
    CASE c.data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(c.data_type)
    END AS data_type,
    m[1] AS n_rows,
    m[1] - m[2] AS n_null,
    100 * (m[1] - m[2]) / nullif(m[1], 0) AS null_pct,
    m[3] AS n_distinct
FROM measured
JOIN information_schema.columns c USING (table_name, column_name)
