SELECT
    order_id, order_item_id, product_id, seller_id, price, freight_value,
    price + freight_value AS item_total,
    order_status,
    order_purchase_timestamp::DATE AS order_date,
    customer_unique_id, customer_state,
    product_category_name, product_weight_g, product_category_name_english,
    seller_state
FROM order_items
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN categories USING (product_category_name)
LEFT JOIN sellers USING (seller_id)
