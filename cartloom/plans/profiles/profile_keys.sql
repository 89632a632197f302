WITH counted (table_name, candidate, counts) AS (
    SELECT 'customers', 'customer_id', list(n)
    FROM (SELECT count(*) AS n FROM customers GROUP BY customer_id)
    UNION ALL
    SELECT 'customers', 'customer_unique_id', list(n)
    FROM (SELECT count(*) AS n FROM customers GROUP BY customer_unique_id)
    UNION ALL
    SELECT 'geolocation', 'geolocation_zip_code_prefix', list(n)
    FROM (SELECT count(*) AS n FROM geolocation GROUP BY geolocation_zip_code_prefix)
    UNION ALL
    SELECT 'categories', 'product_category_name', list(n)
    FROM (SELECT count(*) AS n FROM categories GROUP BY product_category_name)
    UNION ALL
    SELECT 'sellers', 'seller_id', list(n)
    FROM (SELECT count(*) AS n FROM sellers GROUP BY seller_id)
    UNION ALL
    SELECT 'products', 'product_id', list(n)
    FROM (SELECT count(*) AS n FROM products GROUP BY product_id)
    UNION ALL
    SELECT 'shop_orders', 'order_id', list(n)
    FROM (SELECT count(*) AS n FROM shop_orders GROUP BY order_id)
    UNION ALL
    SELECT 'shop_orders', 'customer_id', list(n)
    FROM (SELECT count(*) AS n FROM shop_orders GROUP BY customer_id)
    UNION ALL
    SELECT 'order_items', 'order_id', list(n)
    FROM (SELECT count(*) AS n FROM order_items GROUP BY order_id)
    UNION ALL
    SELECT 'order_items', 'order_item_id', list(n)
    FROM (SELECT count(*) AS n FROM order_items GROUP BY order_item_id)
    UNION ALL
    SELECT 'order_items', 'product_id', list(n)
    FROM (SELECT count(*) AS n FROM order_items GROUP BY product_id)
    UNION ALL
    SELECT 'order_items', 'order_id+order_item_id', list(n)
    FROM (SELECT count(*) AS n FROM order_items GROUP BY order_id, order_item_id)
    UNION ALL
    SELECT 'order_payments', 'order_id', list(n)
    FROM (SELECT count(*) AS n FROM order_payments GROUP BY order_id)
    UNION ALL
    SELECT 'order_payments', 'payment_sequential', list(n)
    FROM (SELECT count(*) AS n FROM order_payments GROUP BY payment_sequential)
    UNION ALL
    SELECT 'order_payments', 'order_id+payment_sequential', list(n)
    FROM (SELECT count(*) AS n FROM order_payments GROUP BY order_id, payment_sequential)
    UNION ALL
    SELECT 'order_reviews', 'order_id', list(n)
    FROM (SELECT count(*) AS n FROM order_reviews GROUP BY order_id)
    UNION ALL
    SELECT 'order_reviews', 'review_id', list(n)
    FROM (SELECT count(*) AS n FROM order_reviews GROUP BY review_id)
    UNION ALL
    SELECT 'order_reviews', 'order_id+review_id', list(n)
    FROM (SELECT count(*) AS n FROM order_reviews GROUP BY order_id, review_id)
)
SELECT
    table_name,
    candidate,
    coalesce(list_sum(counts), 0)::BIGINT AS n_rows,
    coalesce(len(counts), 0) AS n_distinct,
    coalesce(list_max(counts), 0) AS max_rows_per_value,
    n_rows = n_distinct AS is_unique
FROM counted
