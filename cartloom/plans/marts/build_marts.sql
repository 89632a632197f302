WITH orders AS (
    SELECT order_purchase_timestamp::DATE AS day FROM shop_orders
), revenue AS (
    SELECT coalesce(sum(price + freight_value), 0)::DECIMAL(31, 2)
    FROM order_items
    JOIN shop_orders USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT
    'fact_orders' AS table_name,
    count(*) AS n_rows,
    min(day) AS first_date,
    max(day) AS last_date,
    (FROM revenue) AS gross_revenue
FROM orders
UNION ALL
SELECT 'fact_daily_orders', count(DISTINCT day), min(day), max(day), (FROM revenue) FROM orders
UNION ALL
SELECT 'dim_date', coalesce(max(day) - min(day) + 1, 0), min(day), max(day), NULL FROM orders
