WITH winners AS (
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), current_orders AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at) FROM winners
    UNION ALL
    FROM shop_orders ANTI JOIN winners USING (order_id)
), touched AS (
    SELECT order_purchase_timestamp::DATE FROM winners
    UNION
    SELECT order_purchase_timestamp::DATE FROM shop_orders SEMI JOIN winners USING (order_id)
), reviewed AS (
    SELECT
        order_id,
        -- Rounded in whole numbers, so that halves are exact.
        (0.01 * sign(sum(review_score))
            * ((200 * abs(sum(review_score)) + count(*)) // (2 * count(*)))::BIGINT
        )::DECIMAL(7, 2) AS review_score_avg,
        count(review_comment_message) > 0 AS has_comment
    FROM order_reviews
    GROUP BY order_id
), sales AS (
    SELECT
        order_purchase_timestamp::DATE AS order_date,
        count(DISTINCT order_id) AS n_orders,
        coalesce(sum(price), 0) AS prices,
        coalesce(sum(freight_value), 0) AS freight,
        count(price) AS n_items
    FROM current_orders
    LEFT JOIN order_items USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY ALL
), opinions AS (
    SELECT
        order_purchase_timestamp::DATE AS order_date,
        avg(review_score_avg) AS avg_review_score,
        count(review_score_avg) AS n_reviewed_orders,
        count(*) FILTER (has_comment) AS n_commented_reviews
    FROM current_orders
    LEFT JOIN reviewed USING (order_id)
    GROUP BY ALL
)
SELECT
    order_date,
    coalesce(n_orders, 0) AS n_orders,
    (prices + freight)::DECIMAL(31, 2) AS gross_revenue,
    prices::DECIMAL(30, 2) AS items_revenue,
    freight::DECIMAL(30, 2) AS freight_revenue,
    (prices + freight)::DOUBLE / sales.n_orders AS avg_order_value,
    n_items,
    opinions.* EXCLUDE (order_date),
    order_date IN (FROM touched) AS refreshed
FROM opinions
LEFT JOIN sales USING (order_date)
