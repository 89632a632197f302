WITH medians (name, description, photos) AS (
    SELECT
        list(product_name_lenght ORDER BY product_name_lenght NULLS LAST)
            [(count(product_name_lenght) + 1) // 2],
        list(product_description_lenght ORDER BY product_description_lenght NULLS LAST)
            [(count(product_description_lenght) + 1) // 2],
        list(product_photos_qty ORDER BY product_photos_qty NULLS LAST)
            [(count(product_photos_qty) + 1) // 2]
    FROM products
)
SELECT
    product_id,
    coalesce(p.product_name_lenght, name) AS product_name_lenght,
    coalesce(p.product_description_lenght, description) AS product_description_lenght,
    coalesce(p.product_photos_qty, photos) AS product_photos_qty,
    (p.product_name_lenght IS NULL AND name IS NOT NULL)::INT
        + (p.product_description_lenght IS NULL AND description IS NOT NULL)::INT
        + (p.product_photos_qty IS NULL AND photos IS NOT NULL)::INT AS n_imputed
FROM products p, medians
