SELECT
    seller_id,
    review_answer_timestamp::DATE - days_back::INT AS window_start,
    count(*) AS n_reviews,
    count(*) FILTER (review_score <= 2) AS n_negative
FROM order_reviews
JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) USING (order_id),
range(7) windows (days_back)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
HAVING n_negative >= 2 AND 2 * n_negative > n_reviews
