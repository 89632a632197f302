SELECT
    order_id,
    order_status,
    billed::DECIMAL(21, 2) AS billed,
    paid::DECIMAL(20, 2) AS paid,
    (coalesce(paid, 0) - coalesce(billed, 0))::DECIMAL(22, 2) AS difference,
    CASE
        WHEN order_status IS NULL THEN 'unknown_order'
        WHEN billed IS NULL THEN 'no_lines'
        WHEN paid IS NULL THEN 'no_payments'
        WHEN paid > billed THEN 'overpaid'
        WHEN paid < billed THEN 'underpaid'
    END AS finding
FROM shop_orders
FULL JOIN (
    SELECT order_id, sum(price + freight_value) AS billed FROM order_items GROUP BY ALL
) USING (order_id)
FULL JOIN (
    SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL
) USING (order_id)
WHERE finding IS NOT NULL
