SELECT *, price + freight_value AS item_total
FROM order_items
