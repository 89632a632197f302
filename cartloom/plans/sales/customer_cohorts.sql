WITH purchases AS (
    SELECT
        customer_unique_id AS person,
        date_trunc('month', order_purchase_timestamp)::DATE AS month,
        min(month) OVER (PARTITION BY person) AS cohort_month
    FROM shop_orders
    JOIN customers USING (customer_id)
    WHERE order_status NOT IN ('canceled', 'unavailable')
), cohorts AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS months_since,
    count(DISTINCT person) AS n_active,
    cohort_size,
    n_active / cohort_size AS retention
FROM purchases
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
