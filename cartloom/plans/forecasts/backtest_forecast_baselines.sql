WITH demand AS (
    SELECT
        coalesce(product_category_name, 'unknown') AS category,
        order_purchase_timestamp::DATE AS day,
        count(*) AS n
    FROM order_items
    JOIN shop_orders USING (order_id)
    LEFT JOIN products USING (product_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
), dates AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
    FROM demand
), series AS (
    SELECT c.category, date, coalesce(n, 0) AS units
    FROM (FROM (SELECT DISTINCT category FROM demand), dates) c
    LEFT JOIN demand d ON d.category = c.category AND day = date
), origins AS (
    SELECT
        category,
        date AS origin,
        avg(units) OVER (PARTITION BY category ORDER BY date ROWS 27 PRECEDING) AS mean
    FROM series
    QUALIFY isodow(date) = 7 AND date BETWEEN min(date) OVER () + 27 AND max(date) OVER () - 7
), forecasts AS (
    SELECT
        o.category,
        actual.units,
        unnest(['last_week', 'mean_28']) AS method,
        unnest([earlier.units, mean]) AS forecast
    FROM origins o
    JOIN series actual
        ON actual.category = o.category AND actual.date BETWEEN origin + 1 AND origin + 7
    JOIN series earlier ON earlier.category = o.category AND earlier.date = actual.date - 7
)
SELECT
    category,
    method,
    count(*) AS n_forecasts,
    avg(abs(forecast - units)) AS mae,
    sqrt(avg((forecast - units) ^ 2)) AS rmse,
    sum(abs(forecast - units)) / nullif(sum(units), 0) AS wape
FROM forecasts
GROUP BY ALL
