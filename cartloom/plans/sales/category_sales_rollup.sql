WITH sold AS (
    SELECT
        *,
        date_trunc('month', order_purchase_timestamp)::DATE AS month,
        coalesce(product_category_name, 'unknown') AS category
    FROM order_items
    JOIN shop_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT
    ['month_category', 'month', 'category', 'total'][grouping(month, category) + 1] AS level,
    month,
    category,
    count(*) AS n_items,
    count(DISTINCT order_id) AS n_orders,
    sum(price)::DECIMAL(20, 2) AS items_revenue,
    sum(freight_value)::DECIMAL(20, 2) AS freight_revenue
FROM sold
GROUP BY CUBE (month, category)
HAVING n_items > 0
