WITH RECURSIVE ties AS (
    SELECT DISTINCT a.order_id, b.order_id AS tied_order_id
    FROM order_reviews a
    JOIN order_reviews b ON a.review_id = b.review_id AND a.order_id <> b.order_id
), reached (order_id, origin) AS (
    SELECT order_id, order_id FROM order_reviews
    UNION
    SELECT tied_order_id, origin
    FROM reached
    JOIN ties USING (order_id)
    WHERE origin < tied_order_id
)
SELECT
    review_id,
    order_id,
    cluster_id,
    count(DISTINCT order_id) OVER (PARTITION BY cluster_id) AS n_orders,
    count(DISTINCT review_id) OVER (PARTITION BY cluster_id) AS n_reviews
FROM order_reviews
JOIN (SELECT order_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (order_id)
