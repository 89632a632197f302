WITH lines AS (
    SELECT *, order_status IN ('canceled', 'unavailable') AS canceled
    FROM order_items
    JOIN shop_orders USING (order_id)
), scores AS (
    SELECT seller_id, count(*) AS n, avg(score) AS mean
    FROM (SELECT DISTINCT seller_id, order_id FROM lines)
    JOIN (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL)
        USING (order_id)
    GROUP BY ALL
)
SELECT
    seller_id,
    count(DISTINCT order_id) AS n_orders,
    count(DISTINCT order_id) FILTER (canceled) AS n_canceled_orders,
    count(*) FILTER (NOT canceled) AS n_items,
    coalesce(sum(price) FILTER (NOT canceled), 0)::DECIMAL(20, 2) AS items_revenue,
    count(*) FILTER (NOT canceled AND order_delivered_carrier_date > shipping_limit_date)
        AS n_late_items,
    coalesce(any_value(n), 0) AS n_reviewed_orders,
    any_value(mean) AS avg_review_score
FROM sellers
LEFT JOIN lines USING (seller_id)
LEFT JOIN scores USING (seller_id)
GROUP BY seller_id
