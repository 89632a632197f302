SELECT
    order_id,
    last(order_status ORDER BY changed_at, update_id) AS order_status,
    max(changed_at) AS last_changed_at,
    last(update_id ORDER BY changed_at, update_id) AS last_update_id,
    count(*) AS n_updates,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late_updates
FROM (SELECT DISTINCT * FROM order_updates)
GROUP BY order_id
