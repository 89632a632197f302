WITH sales AS (
    SELECT
        product_id,
        date_trunc('week', order_purchase_timestamp)::DATE AS week_start,
        count(*) AS n,
        sum(price) AS prices
    FROM order_items
    JOIN shop_orders USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
    GROUP BY ALL
), weeks AS (
    SELECT product_id, unnest(
        generate_series(min(sales.week_start), (SELECT max(week_start) FROM sales), INTERVAL 7 DAY)
    )::DATE AS week_start
    FROM sales
    GROUP BY product_id
)
SELECT
    product_id,
    week_start,
    coalesce(n, 0) AS units,
    coalesce(prices, 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(n) OVER (
        PARTITION BY product_id ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ), 0)::BIGINT AS units_prior_4_weeks
FROM weeks
LEFT JOIN sales USING (product_id, week_start)
