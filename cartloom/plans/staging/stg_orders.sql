SELECT
    *,
    order_purchase_timestamp::DATE AS order_date,
    order_status = 'delivered' AS is_delivered,
    order_status IN ('canceled', 'unavailable') AS is_canceled
FROM shop_orders
