SELECT
    product_id,
    product_category_name,
    coalesce(product_category_name_english, product_category_name, 'unknown') AS category_english,
    CASE
        WHEN product_category_name_english IS NOT NULL THEN 'translated'
        WHEN product_category_name IS NOT NULL THEN 'original'
        ELSE 'unknown'
    END AS source
FROM products
LEFT JOIN categories USING (product_category_name)
