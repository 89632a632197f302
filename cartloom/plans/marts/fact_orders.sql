WITH paid AS (
    SELECT
        order_id,
        sum(payment_value)::DECIMAL(20, 2) AS payment_value_total,
        max(payment_installments) AS payment_installments_max,
        any_value(payment_type) FILTER (payment_sequential = 1) AS first_payment_type
    FROM order_payments
    GROUP BY order_id
), reviewed AS (
    SELECT
        order_id,
        -- Rounded in whole numbers, so that halves are exact.
        (0.01 * sign(sum(review_score))
            * ((200 * abs(sum(review_score)) + count(*)) // (2 * count(*)))::BIGINT
        )::DECIMAL(5, 2) AS review_score_avg,
        count(review_comment_message) > 0 AS has_comment
    FROM order_reviews
    GROUP BY order_id
)
SELECT
    o.order_id,
    customer_id,
    order_purchase_timestamp::DATE AS order_date,
    order_status,
    order_status = 'delivered' AS is_delivered,
    order_status IN ('canceled', 'unavailable') AS is_canceled,
    order_purchase_timestamp,
    order_delivered_customer_date,
    order_estimated_delivery_date,
    date_diff('day', order_date, order_delivered_customer_date::DATE)::INT AS delivery_time_days,
    date_diff('day', order_estimated_delivery_date, order_delivered_customer_date::DATE)::INT
        AS delay_vs_estimated_days,
    lines.*,
    paid.* EXCLUDE (order_id),
    reviewed.* EXCLUDE (order_id)
FROM shop_orders o
LEFT JOIN paid USING (order_id)
LEFT JOIN reviewed USING (order_id),
LATERAL (
    SELECT
        count(*) AS n_items,
        coalesce(sum(price), 0)::DECIMAL(20, 2) AS items_price_sum,
        coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight_sum,
        coalesce(sum(price + freight_value), 0)::DECIMAL(21, 2) AS order_gross_value
    FROM order_items i
    WHERE i.order_id = o.order_id
) lines
