SELECT *, review_comment_message IS NOT NULL AS has_comment
FROM order_reviews
