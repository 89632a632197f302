SELECT
    customer_unique_id,
    count(DISTINCT customer_id) AS n_customer_ids,
    count(DISTINCT order_id) AS n_orders,
    count(DISTINCT order_id) FILTER (order_status IN ('canceled', 'unavailable'))
        AS n_canceled_orders,
    coalesce(
        sum(price + freight_value) FILTER (order_status NOT IN ('canceled', 'unavailable')), 0
    )::DECIMAL(31, 2) AS gross_value,
    min(order_purchase_timestamp::DATE) AS first_order_date,
    max(order_purchase_timestamp::DATE) AS last_order_date,
    ((SELECT max(order_purchase_timestamp::DATE) FROM shop_orders) - last_order_date)::INT
        AS recency_days
FROM customers
LEFT JOIN shop_orders USING (customer_id)
LEFT JOIN order_items USING (order_id)
GROUP BY customer_unique_id
