SELECT order_id, 'approved_before_purchase' AS issue, order_status FROM shop_orders
WHERE order_approved_at < order_purchase_timestamp
UNION ALL
SELECT order_id, 'carrier_before_approval' AS issue, order_status FROM shop_orders
WHERE order_delivered_carrier_date < order_approved_at
UNION ALL
SELECT order_id, 'delivered_before_carrier' AS issue, order_status FROM shop_orders
WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL
SELECT order_id, 'delivered_before_purchase' AS issue, order_status FROM shop_orders
WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL
SELECT order_id, 'delivered_without_time' AS issue, order_status FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT order_id, 'time_without_delivered' AS issue, order_status FROM shop_orders
WHERE order_status <> 'delivered' AND order_delivered_customer_date IS NOT NULL
