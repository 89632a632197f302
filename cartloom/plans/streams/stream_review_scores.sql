SELECT
    review_answer_timestamp::DATE AS answer_date,
    count(*) AS n_reviews,
    count(*) FILTER (review_score < 3) AS n_negative,
    count(*) FILTER (review_score = 3) AS n_neutral,
    count(*) FILTER (review_score > 3) AS n_positive,
    avg(review_score) AS avg_score
FROM (SELECT DISTINCT review_id, review_answer_timestamp, review_score FROM order_reviews)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
