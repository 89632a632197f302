SELECT
    order_purchase_timestamp::DATE AS order_date,
    count(DISTINCT order_id) FILTER (sold) AS n_orders,
    count(DISTINCT order_id) FILTER (NOT sold) AS n_canceled_orders,
    sum((price IS NOT NULL)::INT) FILTER (sold)::BIGINT AS n_items,
    sum(coalesce(price + freight_value, 0)) FILTER (sold)::DECIMAL(31, 2) AS gross_revenue
FROM (SELECT *, order_status NOT IN ('canceled', 'unavailable') AS sold FROM shop_orders)
LEFT JOIN order_items USING (order_id)
GROUP BY ALL
