WITH cells (table_name, column_name, value) AS (
    SELECT 'shop_orders', 'order_status', order_status::VARCHAR FROM shop_orders
    UNION ALL
    SELECT 'order_payments', 'payment_type', payment_type::VARCHAR FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'review_score', review_score::VARCHAR FROM order_reviews
), counted AS (
    SELECT *, count(*) AS n_rows FROM cells GROUP BY ALL
)
SELECT
    *,
    n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value)::INT AS position
FROM counted
