WITH latest AS (
    FROM order_reviews
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY review_answer_timestamp DESC, order_id
    ) = 1
), used AS (
    SELECT
        review_score <= 2 AS negative,
        trim(regexp_replace(
            replace(replace(replace(replace(replace(strip_accents(lower(review_comment_message)),
                'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'ø', 'o'), 'ł', 'l'),
            '[^a-z0-9]+', ' ', 'g')) AS message
    FROM latest
    WHERE review_comment_message IS NOT NULL AND review_score IN (1, 2, 4, 5)
)
SELECT
    term,
    count(*) FILTER (negative) AS n_negative,
    count(*) FILTER (NOT negative) AS n_positive,
    ((n_negative + 1) / (SELECT count(*) + 2 FROM used WHERE negative))
        / ((n_positive + 1) / (SELECT count(*) + 2 FROM used WHERE NOT negative)) AS negative_ratio
FROM (SELECT negative, unnest(list_distinct(string_split(message, ' '))) AS term FROM used)
WHERE term <> ''
GROUP BY term
HAVING count(*) >= 5
