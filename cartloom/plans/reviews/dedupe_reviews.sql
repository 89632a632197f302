SELECT 'review_id' AS kept_per, *, count(*) OVER (PARTITION BY review_id) AS n_records
FROM order_reviews
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY review_answer_timestamp DESC, order_id, review_id
) = 1
UNION ALL
SELECT 'order_id' AS kept_per, *, count(*) OVER (PARTITION BY order_id) AS n_records
FROM order_reviews
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY review_answer_timestamp DESC, order_id, review_id
) = 1
