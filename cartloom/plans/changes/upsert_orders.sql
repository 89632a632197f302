WITH winners AS (
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT
    * EXCLUDE (update_id, changed_at, received_at),
    update_id AS last_update_id,
    if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS origin
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM shop_orders ANTI JOIN winners USING (order_id)
