WITH dangling (child_table, column_name, missing_value, parent_table) AS (
    SELECT 'products', 'product_category_name', product_category_name, 'categories'
    FROM products ANTI JOIN categories USING (product_category_name)
    UNION ALL
    SELECT 'shop_orders', 'customer_id', customer_id, 'customers'
    FROM shop_orders ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'order_items', 'order_id', order_id, 'shop_orders'
    FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', product_id, 'products'
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'order_items', 'seller_id', seller_id, 'sellers'
    FROM order_items ANTI JOIN sellers USING (seller_id)
    UNION ALL
    SELECT 'order_payments', 'order_id', order_id, 'shop_orders'
    FROM order_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_reviews', 'order_id', order_id, 'shop_orders'
    FROM order_reviews ANTI JOIN shop_orders USING (order_id)
)
SELECT *, count(*) AS n_rows
FROM dangling
WHERE missing_value IS NOT NULL
GROUP BY ALL
