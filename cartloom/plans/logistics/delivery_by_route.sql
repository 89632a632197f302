WITH deliveries AS (
    SELECT DISTINCT
        order_id,
        seller_state,
        customer_state,
        (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date AS late
    FROM shop_orders
    JOIN customers USING (customer_id)
    JOIN order_items USING (order_id)
    JOIN sellers USING (seller_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT
    seller_state,
    customer_state,
    count(*) AS n_orders,
    avg(days) AS avg_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
    avg(late::INT) AS late_share
FROM deliveries
GROUP BY seller_state, customer_state
