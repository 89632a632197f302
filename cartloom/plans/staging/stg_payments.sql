SELECT *, payment_sequential = 1 AS is_first_payment
FROM order_payments
