WITH observations AS (
    SELECT product_category_name AS category, score
    FROM order_items
    JOIN products USING (product_id)
    JOIN (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL)
        USING (order_id)
)
SELECT
    product_id,
    product_category_name,
    coalesce(n, 0) AS n_observations,
    coalesce(mean, (SELECT avg(score) FROM observations)) AS category_encoding
FROM products
LEFT JOIN (SELECT category, count(*) AS n, avg(score) AS mean FROM observations GROUP BY ALL)
    ON category IS NOT DISTINCT FROM product_category_name
