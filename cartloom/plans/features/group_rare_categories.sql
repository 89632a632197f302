SELECT
    product_id,
    product_category_name,
    nullif(count(product_category_name) OVER (PARTITION BY product_category_name), 0)
        AS category_size,
    if(200 * category_size < count(product_category_name) OVER (), 'other', product_category_name)
        AS category_grouped
FROM products
