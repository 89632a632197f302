WITH latest AS (
    FROM order_reviews
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY review_answer_timestamp DESC, order_id
    ) = 1
)
SELECT
    review_id,
    order_id,
    review_score,
    review_comment_message,
    ['negative', 'negative', 'neutral', 'positive', 'positive'][review_score] AS sentiment
FROM latest
WHERE review_comment_message IS NOT NULL AND review_score BETWEEN 1 AND 5
