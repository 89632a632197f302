SELECT
    review_id,
    min(order_id) AS first_order_id,
    max(order_id) AS last_order_id,
    count(*) AS n_copies
FROM order_reviews
GROUP BY
    review_id, review_score, review_comment_title, review_comment_message,
    review_creation_date, review_answer_timestamp
HAVING n_copies > 1
