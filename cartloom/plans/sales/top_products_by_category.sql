WITH sales AS (
    SELECT
        coalesce(product_category_name, 'unknown') AS category,
        product_id,
        count(*) AS n_items,
        sum(price)::DECIMAL(20, 2) AS revenue
    FROM order_items
    JOIN shop_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY ALL
)
SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INT AS position,
    product_id,
    n_items,
    revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
FROM sales
QUALIFY position <= 5
