WITH demand AS (
    SELECT coalesce(product_category_name, 'unknown') AS category,
           order_purchase_timestamp::DATE AS order_date, count(*) AS units
    FROM order_items JOIN shop_orders USING (order_id) LEFT JOIN products USING (product_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
), dates AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM demand
), series AS (
    SELECT category, order_date, coalesce(units, 0) AS units
    FROM (SELECT DISTINCT category FROM demand) CROSS JOIN dates
    LEFT JOIN demand USING (category, order_date)
), histories AS (
    SELECT today.*, past.units::DOUBLE AS past_units,
           median(past.units::DOUBLE) OVER (PARTITION BY today.category, today.order_date) AS expected
    FROM series today JOIN series past
      ON past.category = today.category
     AND today.order_date - past.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
), scored AS (
    SELECT category, order_date, units, expected, median(abs(past_units - expected)) AS spread,
           (units - expected) / greatest(spread, 1) AS score
    FROM histories
    GROUP BY category, order_date, units, expected
    HAVING count(*) = 8
)
SELECT *, CASE WHEN score > 5 THEN 'spike' WHEN score < -5 THEN 'drop' ELSE 'none' END AS anomaly
FROM scored
