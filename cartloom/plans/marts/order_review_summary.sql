SELECT
    order_id,
    -- Rounded in whole numbers, so that halves are exact.
    (0.01 * sign(sum(review_score))
        * ((200 * abs(sum(review_score)) + count(*)) // (2 * count(*)))::BIGINT
    )::DECIMAL(7, 2) AS review_score_avg,
    count(review_comment_message) > 0 AS has_comment
FROM order_reviews
GROUP BY order_id
