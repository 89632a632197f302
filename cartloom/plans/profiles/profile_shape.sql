WITH sizes (table_name, n_rows, n_columns) AS (
    SELECT 'customers', count(*), 5 FROM customers
    UNION ALL
    SELECT 'geolocation', count(*), 5 FROM geolocation
    UNION ALL
    SELECT 'categories', count(*), 2 FROM categories
    UNION ALL
    SELECT 'sellers', count(*), 4 FROM sellers
    UNION ALL
    SELECT 'products', count(*), 9 FROM products
    UNION ALL
    SELECT 'shop_orders', count(*), 8 FROM shop_orders
    UNION ALL
    SELECT 'order_items', count(*), 7 FROM order_items
    UNION ALL
    SELECT 'order_payments', count(*), 5 FROM order_payments
    UNION ALL
    SELECT 'order_reviews', count(*), 7 FROM order_reviews
)
FROM sizes
