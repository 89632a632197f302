SELECT
    month,
    payment_type,
    count(*) AS n_payments,
    count(DISTINCT order_id) AS n_orders,
    sum(payment_value)::DECIMAL(20, 2) AS paid,
    paid::DOUBLE / nullif(sum(sum(payment_value)) OVER (PARTITION BY month), 0) AS paid_share,
    avg(payment_installments) AS avg_installments
FROM order_payments
JOIN (
    SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM shop_orders
    WHERE order_status NOT IN ('canceled', 'unavailable')
) USING (order_id)
GROUP BY month, payment_type
