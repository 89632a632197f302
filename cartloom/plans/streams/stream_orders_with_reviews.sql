SELECT
    order_id,
    review_id,
    order_purchase_timestamp,
    review_answer_timestamp,
    review_score,
    order_delivered_customer_date::DATE > order_estimated_delivery_date AS delivered_late
FROM order_reviews
JOIN shop_orders USING (order_id)
WHERE review_answer_timestamp
    BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 30 DAY
