WITH sales AS (
    SELECT DISTINCT
        order_id,
        seller_id,
        order_purchase_timestamp AS bought,
        if(order_status = 'delivered', order_delivered_customer_date, NULL) AS delivered,
        order_estimated_delivery_date AS estimate
    FROM order_items
    JOIN shop_orders USING (order_id)
)
SELECT
    s.order_id,
    s.seller_id,
    count(h.order_id) AS n_prior_orders,
    count(*) FILTER (h.delivered::DATE > h.estimate) AS n_prior_late,
    avg(h.delivered::DATE - h.bought::DATE) AS avg_prior_days
FROM sales s
LEFT JOIN sales h
    ON h.seller_id = s.seller_id
    AND h.order_id <> s.order_id
    AND h.delivered < s.bought
    AND h.delivered >= s.bought - INTERVAL 90 DAY
GROUP BY ALL
