WITH documents AS MATERIALIZED (
    FROM model_runs WHERE json_valid(metrics)
), measured AS (
    SELECT model_name, run_id, params, member.key AS metric, member.value::DOUBLE AS value
    FROM documents, json_each(metrics) member
    WHERE json_type(metrics) = 'OBJECT' AND member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
)
SELECT
    model_name,
    metric,
    count(*) OVER same_metric AS n_runs,
    avg(value) OVER same_metric AS mean_value,
    value AS best_value,
    run_id AS best_run_id,
    params AS best_params
FROM measured
WINDOW same_metric AS (PARTITION BY model_name, metric)
QUALIFY row_number() OVER (
    same_metric ORDER BY if(metric IN ('mae', 'rmse'), value, -value), run_id
) = 1
