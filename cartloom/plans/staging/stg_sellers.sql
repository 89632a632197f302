SELECT
    seller_id,
    seller_zip_code_prefix,
    trim(regexp_replace(
        replace(replace(replace(replace(replace(strip_accents(lower(seller_city)),
            'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'ø', 'o'), 'ł', 'l'),
        '[^a-z0-9]+', ' ', 'g')) AS seller_city_norm,
    seller_state
FROM sellers
