SELECT p.* REPLACE (c.product_category_name AS product_category_name)
FROM products p
LEFT JOIN categories c ON p.product_category_name = c.product_category_name
