WITH marked AS (
    SELECT *, order_status IS DISTINCT FROM lag(order_status) OVER (
        PARTITION BY order_id ORDER BY changed_at, update_id
    ) AS starts
    FROM (SELECT DISTINCT * FROM order_updates)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY order_id ORDER BY changed_at, update_id
    )::INT AS period_no
    FROM marked
)
SELECT
    order_id,
    period_no,
    order_status,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY order_id ORDER BY period_no) AS valid_to,
    count(*) AS n_updates,
    valid_to IS NULL AS is_current
FROM numbered
GROUP BY order_id, period_no, order_status
