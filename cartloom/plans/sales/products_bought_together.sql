WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM order_items)
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS n_both,
    a.n AS n_a,
    b.n AS n_b,
    n_both * (SELECT count(DISTINCT order_id) FROM order_items) / (n_a * n_b) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, n_a, n_b
HAVING n_both > 1
