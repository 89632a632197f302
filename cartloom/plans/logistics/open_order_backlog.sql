WITH dates AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT order_purchase_timestamp::DATE AS day FROM shop_orders)
), orders AS (
    SELECT
        order_purchase_timestamp::DATE AS bought,
        coalesce(order_delivered_customer_date::DATE, DATE 'infinity') AS delivered,
        order_estimated_delivery_date AS estimate
    FROM shop_orders
    WHERE order_status NOT IN ('canceled', 'unavailable')
)
SELECT date, count(bought) AS n_open, count(*) FILTER (estimate < date) AS n_overdue
FROM dates
LEFT JOIN orders ON bought <= date AND date < delivered
GROUP BY date
