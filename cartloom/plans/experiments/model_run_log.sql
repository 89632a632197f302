WITH stored AS MATERIALIZED (
    FROM model_runs
    WHERE coalesce(json_valid(params), true) AND coalesce(json_valid(metrics), true)
)
SELECT
    run_id,
    model_name,
    CASE WHEN json_type(params, '$.max_depth') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (params ->> '$.max_depth')::DOUBLE END AS max_depth,
    CASE WHEN json_type(params, '$.learning_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (params ->> '$.learning_rate')::DOUBLE END AS learning_rate,
    CASE WHEN json_type(metrics, '$.mae') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (metrics ->> '$.mae')::DOUBLE END AS mae,
    CASE WHEN json_type(metrics, '$.n_orders') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (metrics ->> '$.n_orders')::DOUBLE END AS n_orders,
    false AS is_new
FROM stored
UNION ALL
SELECT
    coalesce(max(run_id), 0) + 1, 'order_count', NULL, NULL, NULL,
    (SELECT count(*) FROM shop_orders), true
FROM stored
