WITH dates AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT order_purchase_timestamp::DATE AS day FROM shop_orders)
)
SELECT
    date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    day(date)::INT AS day,
    isodow(date)::INT AS day_of_week_iso,
    strftime(date, '%a') AS day_name_short,
    rpad(monthname(date), 9, ' ') AS month_name,
    weekofyear(date)::INT AS week_of_year,
    isodow(date) >= 6 AS is_weekend
FROM dates
