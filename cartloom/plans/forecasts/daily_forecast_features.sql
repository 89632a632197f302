WITH targets AS (
    SELECT
        order_purchase_timestamp::DATE AS order_date,
        coalesce(sum(payment_value), 0)::DECIMAL(30, 2) AS daily_total_revenue,
        count(DISTINCT order_id) AS daily_order_count
    FROM shop_orders
    LEFT JOIN order_payments USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
), dates AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date
    FROM targets
), series (target, order_date, value) AS (
    SELECT 'daily_total_revenue', date, coalesce(daily_total_revenue, 0)::DOUBLE
    FROM dates LEFT JOIN targets ON date = order_date
    UNION ALL
    SELECT 'daily_order_count', date, coalesce(daily_order_count, 0)::DOUBLE
    FROM dates LEFT JOIN targets ON date = order_date
)
SELECT
    *,
    lag(value, 1) OVER by_date AS lag_1,
    lag(value, 7) OVER by_date AS lag_7,
    lag(value, 28) OVER by_date AS lag_28,
    if(lag_7 IS NULL, NULL, avg(value) OVER (by_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
        AS mean_7,
    if(lag_28 IS NULL, NULL, avg(value) OVER (by_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
        AS mean_28,
    isodow(order_date)::INT AS day_of_week_iso,
    month(order_date)::INT AS month
FROM series
WINDOW by_date AS (PARTITION BY target ORDER BY order_date)
