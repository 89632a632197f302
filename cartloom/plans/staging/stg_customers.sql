SELECT
    customer_id,
    customer_unique_id,
    customer_zip_code_prefix,
    trim(regexp_replace(
        replace(replace(replace(replace(replace(strip_accents(lower(customer_city)),
            'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'ø', 'o'), 'ł', 'l'),
        '[^a-z0-9]+', ' ', 'g')) AS customer_city_norm,
    customer_state
FROM customers
