SELECT
    order_id,
    count(*) AS n_items,
    sum(price)::DECIMAL(20, 2) AS items_price_sum,
    sum(freight_value)::DECIMAL(20, 2) AS freight_sum,
    sum(price + freight_value)::DECIMAL(21, 2) AS order_gross_value
FROM order_items
GROUP BY order_id
