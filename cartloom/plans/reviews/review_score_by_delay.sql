WITH reviewed AS (
    SELECT
        order_id,
        -- Rounded in whole numbers, so that halves are exact.
        (0.01 * sign(sum(review_score))
            * ((200 * abs(sum(review_score)) + count(*)) // (2 * count(*)))::BIGINT
        )::DECIMAL(7, 2) AS review_score_avg,
        count(review_comment_message) > 0 AS has_comment
    FROM order_reviews
    GROUP BY order_id
)
SELECT
    (order_delivered_customer_date::DATE - order_estimated_delivery_date)::INT AS delay_days,
    count(*) AS n_orders,
    count(review_score_avg) AS n_reviewed_orders,
    avg(review_score_avg) AS avg_review_score,
    avg((review_score_avg <= 2)::INT) AS negative_share,
    avg(has_comment::INT) AS commented_share
FROM shop_orders
LEFT JOIN reviewed USING (order_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY ALL
