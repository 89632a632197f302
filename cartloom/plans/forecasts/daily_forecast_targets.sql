SELECT
    order_purchase_timestamp::DATE AS order_date,
    coalesce(sum(payment_value), 0)::DECIMAL(30, 2) AS daily_total_revenue,
    count(DISTINCT order_id) AS daily_order_count
FROM shop_orders
LEFT JOIN order_payments USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
