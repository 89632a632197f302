SELECT
    order_id,
    sum(payment_value)::DECIMAL(20, 2) AS payment_value_total,
    max(payment_installments) AS payment_installments_max,
    any_value(payment_type) FILTER (payment_sequential = 1) AS first_payment_type
FROM order_payments
GROUP BY order_id
